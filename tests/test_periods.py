"""Test calendar functions against Python's datetime module."""

from datetime import date, timedelta

from tests.building import make_df, values
from tidebook.functions import periods


def test_period_functions_match_datetime_over_eight_years(spark):
    days_df = make_df(
        spark,
        "day date",
        [(date(2021, 1, 1) + timedelta(days=offset),) for offset in range(8 * 365)],
    )
    month = periods.yyyymm("day")
    result_df = days_df.select(
        "day",
        periods.sunday_week("day"),
        periods.first_day(month),
        periods.quarter_start(periods.quarter_label("day")),
        periods.position_in_period(month, 6),
    )
    for day, week, first_day, quarter_start, position in result_df.collect():
        assert week == int(day.strftime("%U")) + (date(day.year, 1, 1).weekday() != 6)
        assert first_day == day.replace(day=1)
        assert quarter_start == day.year * 100 + (day.month - 1) // 3 * 3 + 1
        assert position == (day.month - 1) % 6 + 1


def test_month_diff_counts_boundaries_and_year_diff_counts_completed_years(spark):
    date_ranges_df = make_df(
        spark,
        "start date, end date",
        [
            ("2024-01-31", "2024-02-01"),
            ("2004-02-29", "2022-02-28"),
            ("2004-02-29", "2022-03-01"),
        ],
    )
    result_df = date_ranges_df.select(
        periods.count_month_boundaries("start", "end"),
        periods.completed_years("start", "end"),
    )
    assert values(result_df) == [(1, 0), (216, 17), (217, 18)]
