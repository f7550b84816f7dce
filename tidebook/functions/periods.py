"""Date and period helpers. Months are represented as `yyyymm` integers throughout the warehouse."""

from calendar import monthrange
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel date on which only open-ended memberships are still valid.
OPEN_END_DATE = date(9999, 12, 31)

PORTUGUESE_MONTHS = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def month_of(day: date) -> int:
    """Convert a Python date to a `yyyymm` integer."""
    return day.year * 100 + day.month


def subtract_months(month: int, num_months: int) -> int:
    """Subtract `num_months` months from a `yyyymm`."""
    year, month_offset = divmod(month // 100 * 12 + month % 100 - 1 - num_months, 12)
    return year * 100 + month_offset + 1


def subtract_years(day: date, num_years: int) -> date:
    """Subtract `num_years` calendar years from a date, clamping to the last day of the month."""
    return date(
        day.year - num_years,
        day.month,
        min(day.day, monthrange(day.year - num_years, day.month)[1]),
    )


def yyyymm(day: Column | str) -> Column:
    """Convert a date column to `yyyymm` (year * 100 + month)."""
    return F.year(day) * 100 + F.month(day)


def get_date_column(df: DataFrame) -> str:
    """Return the name of a warehouse table's first date column, falling back to `yyyymm`."""
    return next(
        (name for name, data_type in df.dtypes if data_type == "date"), "yyyymm"
    )


def month_column(df: DataFrame) -> str:
    """Return `yyyymm` if the warehouse table has that column, otherwise the name of its first date column."""
    return "yyyymm" if "yyyymm" in df.columns else get_date_column(df)


def month_from_column(date_col: str) -> Column:
    """Return the `yyyymm` expression for `date_col`, which names a date column or `yyyymm` itself."""
    return F.col("yyyymm") if date_col == "yyyymm" else yyyymm(date_col)


def get_month_expr(df: DataFrame) -> Column:
    """Return the `yyyymm` expression for a warehouse table."""
    return month_from_column(month_column(df))


def is_in_or_after_month(date_col: str, start_month: int) -> Column:
    """Check whether a date or `yyyymm` column is in or after `start_month`. Supports predicate pushdown."""
    return F.col(date_col) >= (
        start_month if date_col == "yyyymm" else first_day(F.lit(start_month))
    )


def is_in_months(date_col: str, months: Collection[int]) -> Column:
    """Check whether a date or `yyyymm` column is in one of `months`, where 0 matches null.

    The result is never null, and the range predicate can be pushed down to the scan.
    """
    matches_null = F.isnull(date_col) if 0 in months else F.lit(False)
    if not (sorted_months := sorted(set(months) - {0})):
        return matches_null
    in_range = is_in_or_after_month(date_col, sorted_months[0]) & ~is_in_or_after_month(
        date_col, subtract_months(sorted_months[-1], -1)
    )
    return matches_null | (
        F.isnotnull(date_col)
        & in_range
        & month_from_column(date_col).isin(sorted_months)
    )


def year_part(month: Column | str) -> Column:
    """Extract the year from a `yyyymm`."""
    return F.floor(as_column(month) / 100).cast("int")


def month_part(month: Column | str) -> Column:
    """Extract the month number (1 to 12) from a `yyyymm`."""
    return F.pmod(month, 100)


def first_day(month: Column | str) -> Column:
    """Return the first day of a `yyyymm`."""
    return F.make_date(year_part(month), month_part(month), F.lit(1))


def month_index(month: Column | str) -> Column:
    """Convert a `yyyymm` to an index that is contiguous across years, for use in window range frames."""
    return year_part(month) * 12 + month_part(month) - 1


def period_index(month: Column | str, months_per_period: int) -> Column:
    """Return the sequential index of the calendar quarter (3), half-year (6) or year (12) containing a `yyyymm`."""
    return F.floor(month_index(month) / months_per_period)


def position_in_period(month: Column | str, months_per_period: int) -> Column:
    """Return the 1-based position of a `yyyymm` within its quarter (3), half-year (6) or year (12)."""
    return (month_part(month) - 1) % months_per_period + 1


def quarter_label(day: Column | str) -> Column:
    """Format a date as a quarter label, e.g. '2025-Q1'."""
    return F.concat(
        F.lpad(F.year(day).cast("string"), 4, "0"),
        F.lit("-Q"),
        F.quarter(day).cast("string"),
    )


def quarter_start(label: Column | str) -> Column:
    """Return the first `yyyymm` of a quarter label such as '2025-Q1'."""
    return (
        F.substring(label, 1, 4).cast("int") * 100
        + F.substring(label, 7, 1).cast("int") * 3
        - 2
    )


def month_label(month: Column | str) -> Column:
    """Format a `yyyymm` as a dashboard label, e.g. 'Março/2025'."""
    month_name = F.element_at(F.lit(list(PORTUGUESE_MONTHS)), month_part(month))
    return F.concat(month_name, F.lit("/"), year_part(month).cast("string"))


def sunday_week(day: Column | str) -> Column:
    """Return the week of the year, where weeks start on Sunday and week 1 contains 1 January."""
    return (
        F.floor((F.dayofyear(day) + F.dayofweek(F.trunc(day, "year")) - 2) / 7) + 1
    ).cast("int")


def count_month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between `start` and `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Count the full years between `start` and `end`. A year is complete on the anniversary of `start`."""
    start_mmdd, end_mmdd = (
        F.month(day) * 100 + F.dayofmonth(day) for day in (start, end)
    )
    return F.year(end) - F.year(start) - (start_mmdd > end_mmdd).cast("int")
