"""Week dates: parsing month/day/year text, calendar parts and ISO formatting.

All helpers are built-in expressions and do not depend on the session time zone: days are
computed from ``unix_date`` / ``unix_micros``, which count from the UTC epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted week-date layouts, tried in this order on the trimmed text:
# month/day/four-digit year, month/day/two-digit year (read as 2000 + yy), ISO year-month-day.
DATE_FORMATS = ("M/d/yyyy", "M/d/yy", "yyyy-MM-dd")

MICROS_PER_DAY = 86_400_000_000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, formats=DATE_FORMATS) -> Column:
    """Text to a date using the first layout that reads the whole trimmed text; else null."""
    text = F.trim(_c(c))
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def format_date(c, with_time: bool = False) -> Column:
    """Date (or timestamp) to ISO text, ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_c(c), "yyyy-MM-dd HH:mm:ss" if with_time else "yyyy-MM-dd")


def iso_week(d) -> Column:
    """ISO-8601 week of year (weeks start on Monday, week 1 holds the first Thursday)."""
    return F.weekofyear(_c(d))


def ordinal_week(d) -> Column:
    """Week counted from January 1st in blocks of seven days: (day of year - 1) div 7 + 1."""
    return (F.floor((F.dayofyear(_c(d)) - 1) / 7) + 1).cast("int")


def _saturday_on_or_after(d) -> Column:
    # dayofweek: Sunday = 1 .. Saturday = 7
    return F.date_add(_c(d), (F.lit(7) - F.dayofweek(_c(d))).cast("int"))


def us_week(d) -> Column:
    """Week of year with weeks ending on Saturday: ordinal week of the Saturday on or after."""
    return ordinal_week(_saturday_on_or_after(d))


def us_year(d) -> Column:
    """Year of the Saturday on or after the date (the week-based year of ``us_week``)."""
    return F.year(_saturday_on_or_after(d))


def week_number(d, convention: str = "iso") -> Column:
    """Week of year under ``iso``, ``us`` or ``ordinal`` conventions."""
    if convention == "iso":
        return iso_week(d)
    if convention == "us":
        return us_week(d)
    if convention == "ordinal":
        return ordinal_week(d)
    raise ValueError(f"unknown week convention {convention!r}")


def year_number(d, convention: str = "iso") -> Column:
    """Calendar year, or the Saturday-week year for the ``us`` convention."""
    return us_year(d) if convention == "us" else F.year(_c(d))


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def day_start_micros(d) -> Column:
    """Microseconds since the epoch at midnight UTC of a date."""
    return F.unix_date(_c(d)).cast("long") * F.lit(MICROS_PER_DAY)
