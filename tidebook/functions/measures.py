"""Column expressions for ratios, null-safe sums, bucketing and row hashes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.functions.periods import as_column

MONEY_TYPE = "decimal(28,2)"
WEALTH_TYPE = "decimal(28,4)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(
    value: Column | str, data_type: str = MONEY_TYPE, where: Column | None = None
) -> Column:
    """Return the exact sum over rows matching `where`, or 0 if there are no non-null values."""
    filtered_value = value if where is None else F.when(where, as_column(value))
    return zero_if_null(F.sum(filtered_value)).cast(data_type)


def mean(value: Column | str) -> Column:
    """Return the unrounded mean. Spark's built-in `avg` keeps only four more decimal places than its decimal input."""
    return safe_divide(F.sum(value), F.count(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def safe_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator` as a double, or null if the denominator is zero."""
    return safe_divide(as_column(numerator) * 100, denominator)


def growth_pct(value: Column | str, base: Column | str) -> Column:
    """Return the unrounded percent change from `base`, or null if `base` is not positive."""
    base = as_column(base)
    return F.when(base > 0, safe_percent(as_column(value) - base, base))


def label_by_threshold(
    value: Column | str, below_label: object, thresholds: Sequence[tuple[float, object]]
) -> Column:
    """Return the label of the highest threshold the value reaches, given ascending `(lower bound, label)` pairs.

    Values below the first bound get `below_label`; null stays null.
    """
    value = as_column(value)
    label_expr = F.when(value < thresholds[0][0], F.lit(below_label))
    for lower_bound, label in reversed(thresholds):
        label_expr = label_expr.when(value >= lower_bound, label)
    return label_expr


def _concat_values(separator: str, values: Sequence[Column | str]) -> Column:
    return F.array_join(
        F.array(*(as_column(value).cast("string") for value in values)), separator, ""
    )


def row_sha256(*values: Column | str) -> Column:
    """Return the hex SHA-256 of the values joined by '|', treating nulls as empty strings."""
    return F.sha2(_concat_values("|", values), 256)


def row_md5(*values: Column | str) -> Column:
    """Return the hex MD5 of the values joined by '_', treating nulls as empty strings."""
    return F.md5(_concat_values("_", values))
