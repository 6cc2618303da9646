"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    dayofweek,
    floor,
    least,
    lit,
    month,
    pmod,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

# The Unix epoch (1970-01-01, day 0 of unix_date) was a Thursday.
_DAYS_SINCE_MONDAY_AT_EPOCH = 3


def _count_weekdays_before(epoch_day: Column) -> Column:
    days_since_monday = epoch_day + _DAYS_SINCE_MONDAY_AT_EPOCH
    return floor(days_since_monday / 7) * 5 + least(pmod(days_since_monday, 7), lit(5))


def business_days(start: Column | str, end: Column | str) -> Column:
    """Count the weekdays from ``start`` to ``end`` inclusive, or return 0 if ``end`` is earlier.

    Full weeks are counted by division, so the cost does not depend on the length of the range.
    """
    start_day = unix_date(start)
    end_day = unix_date(end)
    weekday_count = _count_weekdays_before(end_day + 1) - _count_weekdays_before(
        start_day
    )
    return when(end_day < start_day, 0).otherwise(weekday_count).cast("int")


@cache
def lead_time() -> Column:
    """Return an order's lead time in business days from ``order_date`` to ``ship_date``."""
    return business_days("order_date", "ship_date")


def is_business_day(date_col: Column | str) -> Column:
    return weekday(date_col) < 5


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the months since year 0, for computing differences in calendar months."""
    return year(date_col) * 12 + month(date_col) - 1


def ceil_to_date(timestamp_col: Column) -> Column:
    """Round a ``timestamp_ntz`` up to a date. A timestamp at exactly midnight keeps its date."""
    date_col = timestamp_col.cast("date")
    return when(date_col.cast("timestamp_ntz") == timestamp_col, date_col).otherwise(
        date_add(date_col, 1)
    )
