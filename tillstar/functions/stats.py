"""Mean, population deviation and standard scores from exact sums.

Per group the sums ``n``, ``S = sum(x)`` and ``Q = sum(x*x)`` are exact
(integers or decimals). Then ``n*Q - S*S`` is exact and is zero exactly when
every value is equal, so a zero deviation is recognised without a floating
tolerance. Only the final square root and division run in double precision,
which IEEE arithmetic rounds correctly; the same inputs always give the same
score, whatever the order in which rows were summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_EXACT = DecimalType(38, 4)
_VALUE = DecimalType(18, 2)


def exact_square(x: Column) -> Column:
    """``x*x`` as an exact decimal (values up to 16 integer digits)."""
    v = x.cast(_VALUE)
    return v * v


def spread(n: Column, s: Column, q: Column) -> Column:
    """``n*Q - S*S``: ``n^2`` times the population variance, exact."""
    s_ = s.cast(_VALUE)
    return (n.cast(DecimalType(18, 0)) * q.cast(_EXACT)).cast(_EXACT) - (s_ * s_).cast(_EXACT)


def mean(n: Column, s: Column) -> Column:
    return s.cast("double") / n.cast("double")


def stddev_pop(n: Column, s: Column, q: Column) -> Column:
    return F.sqrt(spread(n, s, q).cast("double")) / n.cast("double")


def z_score(x: Column, n: Column, s: Column, q: Column) -> Column:
    """``(x - mean) / sd`` as ``(n*x - S) / sqrt(n*Q - S*S)``; NULL when the deviation is zero."""
    d = spread(n, s, q)
    num = (n.cast(DecimalType(18, 0)) * x.cast(_VALUE)).cast(_EXACT) - s.cast(_EXACT)
    return F.when(d > 0, num.cast("double") / F.sqrt(d.cast("double")))


def excess(x: Column, n: Column, s: Column) -> Column:
    """``n*x - S``: ``n`` times the distance of ``x`` above the mean, exact."""
    return (n.cast(DecimalType(18, 0)) * x.cast(_VALUE)).cast(_EXACT) - s.cast(_EXACT)
