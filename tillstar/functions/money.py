"""Money handling: price text cleaning and decimal types.

Prices are stored as ``decimal(10,2)``; sums of them widen to ``decimal(20,2)``.
Price text arrives in many spellings (``$12.50``, ``12.50$``, `` $12.50 ``,
``$12.505``). The cleaning rule is exact: it never goes through a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
REVENUE = DecimalType(20, 2)

# An optionally signed decimal number: digits, optionally a point and digits.
PRICE_PATTERN = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?\z"


def strip_price_text(raw: Column) -> Column:
    """Remove every ``$`` and then the surrounding white space."""
    no_dollar = F.regexp_replace(raw, r"\$", "")
    return F.regexp_replace(no_dollar, r"^\s+|\s+$", "")


def clean_price(raw: Column) -> Column:
    """Parse price text to ``decimal(10,2)``, or NULL when it is not a valid price.

    The value is rounded half away from zero to two places. Rounding is done on
    the digits themselves: the third fractional digit alone decides whether the
    magnitude goes up by one cent, so no intermediate rounding can creep in.
    A result outside ``decimal(10,2)`` is invalid and gives NULL.
    """
    text = strip_price_text(raw)
    ok = text.rlike(PRICE_PATTERN)
    sign = F.regexp_extract(text, PRICE_PATTERN, 1)
    whole = F.regexp_replace(F.regexp_extract(text, PRICE_PATTERN, 2), r"^0+(?=[0-9])", "")
    frac = F.regexp_extract(text, PRICE_PATTERN, 3)
    cents_text = F.rpad(F.substring(frac, 1, 2), 2, "0")
    round_up = F.substring(frac, 3, 1) >= F.lit("5")
    magnitude = F.concat(whole, F.lit("."), cents_text).try_cast(DecimalType(38, 2))
    magnitude = F.when(round_up, magnitude + F.lit(0.01).cast(DecimalType(3, 2))).otherwise(
        magnitude
    )
    signed = F.when(sign == "-", -magnitude).otherwise(magnitude)
    fits = F.abs(signed) <= F.lit("99999999.99").cast(DecimalType(10, 2))
    return F.when(ok & fits, signed.cast(MONEY))


def line_total(quantity: Column, price: Column) -> Column:
    """Quantity times price as exact ``decimal(10,2)``; overflow raises (ANSI)."""
    return (quantity.cast(DecimalType(10, 0)) * price).cast(MONEY)
