"""Rounded ratios with exact half-away-from-zero rounding.

Reports show ratios and percentages to two places. Dividing decimals in Spark
first rounds the quotient to a fixed scale, so a second rounding to two places
could round twice. Here the quotient is formed in integer hundredths with the
exact integral division ``div``: ``sign * ((2|n| + |d|) div 2|d|)``. A zero or
NULL divisor yields NULL instead of an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_EXACT = DecimalType(38, 4)


def ratio2(num: Column, den: Column, scale: int = 1) -> Column:
    """``round(scale * num / den, 2)`` as a double; exact for decimal and integral input."""
    n = num.cast(_EXACT) * F.lit(100 * scale)
    d = den.cast(_EXACT)
    safe_d = F.when(d != 0, d)
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(safe_d), F.abs(safe_d) * 2)
    negative = (n < 0) != (d < 0)
    hundredths = F.when(negative & (n != 0), -magnitude).otherwise(magnitude)
    return hundredths.cast("double") / F.lit(100.0)


def pct_change(current: Column, base: Column) -> Column:
    """``100 * (current - base) / base`` rounded to two places; NULL on a zero or NULL base."""
    return ratio2(current - base, base, scale=100)


def round2(x: Column) -> Column:
    """Round a double half away from zero to two places."""
    return F.round(x, 2)
