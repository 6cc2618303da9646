from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from orderloom.functions.dates import business_days, ceil_to_date
from orderloom.operators.spans import expand_days, expand_months
from tests.support import collect_sorted_rows, settings


def test_business_days_matches_brute_force_count(spark):
    base_dates = [
        date(1, 1, 5),
        date(1582, 10, 1),
        date(1969, 12, 20),
        date(2024, 2, 20),
    ]
    date_ranges = [
        (base_date + timedelta(offset), base_date + timedelta(offset + length))
        for base_date in base_dates
        for offset in range(14)
        for length in [*range(-3, 16), 400]
    ]
    ranges_df = spark.createDataFrame(date_ranges, "start date, end date")
    for start, end, day_count in ranges_df.select(
        "*", business_days("start", "end")
    ).collect():
        dates = (start + timedelta(n) for n in range((end - start).days + 1))
        assert day_count == sum(day.weekday() < 5 for day in dates), (start, end)


def test_business_days_returns_null_for_null_date(spark):
    null_date = lit(None).cast("date")
    valid_date = lit(date(2024, 1, 8))
    result_df = spark.range(1).select(
        business_days(null_date, valid_date), business_days(valid_date, null_date)
    )
    assert collect_sorted_rows(result_df) == [(None, None)]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_date_ranges_are_inclusive_in_any_time_zone(spark, zone):
    date_ranges = [
        (date(2011, 12, 29), date(2012, 1, 1)),
        (date(2012, 3, 2), date(2012, 2, 1)),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        ranges_df = spark.createDataFrame(date_ranges, "a date, b date")
        days = collect_sorted_rows(expand_days(ranges_df, "a", "b", "day"), "day")
        months = collect_sorted_rows(
            expand_months(ranges_df, "a", "b", "month"), "month"
        )
    assert days == [(date(2011, 12, 29) + timedelta(n),) for n in range(4)]
    assert months == [(date(2011, 12, 1),), (date(2012, 1, 1),)]


def test_ceil_to_date_rounds_up_after_midnight(spark):
    timestamps = ["2024-03-01 00:00:00", "2024-03-01 00:00:00.000001"]
    date_cols = (
        ceil_to_date(lit(timestamp).cast("timestamp_ntz")) for timestamp in timestamps
    )
    assert collect_sorted_rows(spark.range(1).select(*date_cols)) == [
        (date(2024, 3, 1), date(2024, 3, 2))
    ]
