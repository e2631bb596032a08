"""Calendar expressions: date parsing, date parts, day type, quarter, season, half."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally followed by a space and HH:MM:SS.
ORDER_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Season names in calendar order of their first month, and the display order.
SEASONS = ["Spring", "Summer", "Fall", "Winter"]


def parse_order_date(raw: Column) -> Column:
    """Parse an order date; NULL when the text is not a real ``YYYY-MM-DD`` date.

    A trailing `` HH:MM:SS`` is accepted and dropped. Other layouts, such as
    ``MM/DD/YYYY``, and impossible dates such as ``2019-02-30`` give NULL. This runs on
    every feed line, so text of the right layout is cast, which is far cheaper than
    parsing it by a format.
    """
    return F.when(raw.rlike(ORDER_DATE_PATTERN), F.substring(raw, 1, 10).try_cast("date"))


def date_parts(date: Column) -> dict[str, Column]:
    """Year, month and day of month as integers (NULL for a NULL date)."""
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def day_type(date: Column) -> Column:
    """``Weekend`` for Saturday and Sunday, otherwise ``Weekday`` (also for NULL)."""
    return F.when(F.dayofweek(date).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def quarter_or_fourth(date: Column) -> Column:
    """Calendar quarter from the month, where a NULL date counts as quarter 4."""
    return F.coalesce(F.quarter(date), F.lit(4))


def season(date: Column) -> Column:
    """Mar-May Spring, Jun-Aug Summer, Sep-Nov Fall, Dec-Feb Winter; NULL stays NULL."""
    m = F.month(date)
    return (
        F.when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isin(9, 10, 11), F.lit("Fall"))
        .when(m.isin(12, 1, 2), F.lit("Winter"))
    )


def season_order(name: Column) -> Column:
    """Sort position of a season name: Spring 1 ... Winter 4, NULL 0 (sorts first)."""
    return F.coalesce(F.array_position(F.array(*[F.lit(s) for s in SEASONS]), name), F.lit(0))


def half_year(month: Column) -> Column:
    """``H1`` for months 1 to 6, otherwise ``H2`` (also for a NULL month)."""
    return F.when(month <= 6, F.lit("H1")).otherwise(F.lit("H2"))
