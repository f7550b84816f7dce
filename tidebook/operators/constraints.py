"""Checks for constraints that Parquet cannot enforce, expressed as queries that return the violating rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class ConstraintViolationError(RuntimeError):
    """Raised when written data violates a constraint and is therefore not published."""


def repeated_keys(
    rows: DataFrame, key: Sequence[str], counter: Observation | None = None
) -> DataFrame:
    """Return duplicate `key` values with their count in `copies`. `counter` records the total row count as `rows`."""
    key_counts = rows.groupBy(*key).agg(F.count("*").alias("copies"))
    if counter is not None:
        # Observe in the final stage, where Spark counts each partition exactly once even if its task is retried.
        key_counts = key_counts.observe(
            counter, F.coalesce(F.sum("copies"), F.lit(0)).alias("rows")
        )
    return key_counts.where("copies > 1")


def assert_no_violations(violations: DataFrame, rule: str) -> None:
    """Raise `ConstraintViolationError` with a few sample rows if `violations` is not empty."""
    sample_rows = violations.take(3)
    if sample_rows:
        raise ConstraintViolationError(
            f"{rule}: {[row.asDict() for row in sample_rows]}"
        )
