"""Calendar expressions: the flight date, weekday numbering and the weekend flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flight_date(year: Column | str = "YEAR", month: Column | str = "MONTH",
                day: Column | str = "DAY") -> Column:
    """Date from its parts.  Under ANSI mode an impossible date raises."""
    return F.make_date(_col(year), _col(month), _col(day))


def weekday_from_monday(date: Column | str) -> Column:
    """Day of week counted Monday 0 to Sunday 6 (``dayofweek`` counts Sunday 1)."""
    return F.weekday(_col(date))


def is_weekend(date: Column | str) -> Column:
    """True exactly on Saturday and Sunday."""
    return weekday_from_monday(date).isin(5, 6)


def day_type(weekend_flag: Column | str) -> Column:
    """Readable label of the weekend flag."""
    return F.when(_col(weekend_flag), F.lit("Weekend")).otherwise(F.lit("Weekday"))
