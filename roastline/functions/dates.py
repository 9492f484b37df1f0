"""Date and time-of-day parsing for the till feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Till order dates arrive as month/day/year or year-month-day text.
MDY_PATTERN = "M/d/yyyy"
YMD_PATTERN = "yyyy-M-d"
TIME_PATTERN = "HH:mm:ss"
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
YMD_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TIME_SHAPE = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_order_date(text: Column) -> Column:
    """Month/day/year first, then year-month-day, else NULL.

    Text is not trimmed, so padded, blank and impossible dates (2024-02-30) are NULL.
    """
    # A cheap shape test first: a failed parse costs far more than a regex match.
    mdy = F.when(text.rlike(MDY_SHAPE), F.try_to_date(text, MDY_PATTERN))
    ymd = F.when(text.rlike(YMD_SHAPE), F.try_to_date(text, YMD_PATTERN))
    return F.coalesce(mdy, ymd)


def _time_of_day(text: Column) -> Column:
    return F.when(text.rlike(TIME_SHAPE), F.try_to_timestamp(text, F.lit(TIME_PATTERN)))


def hour_of_time(text: Column) -> Column:
    """Hour 0-23 of an HH:MM:SS text, NULL when missing or unreadable."""
    return F.hour(_time_of_day(text))


def seconds_of_day(text: Column) -> Column:
    """Seconds since midnight of an HH:MM:SS text, NULL when missing or unreadable."""
    ts = _time_of_day(text)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def format_seconds_of_day(seconds: Column) -> Column:
    """HH:MM:SS text of a second count, wrapping past midnight."""
    s = F.pmod(seconds, F.lit(86400))
    return F.concat_ws(":",
                       F.lpad((s / 3600).cast("int").cast("string"), 2, "0"),
                       F.lpad(((s % 3600) / 60).cast("int").cast("string"), 2, "0"),
                       F.lpad((s % 60).cast("string"), 2, "0"))


def month_index(d: Column) -> Column:
    """Months since year 0, so differences give whole-month ages."""
    return F.year(d) * 12 + F.month(d)
