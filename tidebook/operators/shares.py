"""Percent-of-total calculation that avoids a window function, which would shuffle a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.measures import safe_percent
from tidebook.operators.joins import join_dimension
from tidebook.sources.scratch import checkpoint


def with_percent_of_total(
    df: DataFrame,
    value_col: str,
    within: Sequence[str] = (),
    output_col: str = "share_pct",
) -> DataFrame:
    """Add each row's `value_col` as a percentage of its non-null `within` group's total, or of the grand total.

    The percentage is null where the total is 0.
    """
    df = checkpoint(df)
    totals_df = df.groupBy(*within).agg(F.sum(value_col).alias("_total"))
    with_total_df = (
        join_dimension(df, totals_df, within)
        if within
        else df.withColumn("_total", totals_df.scalar())
    )
    return with_total_df.select(
        *df.columns, safe_percent(value_col, "_total").alias(output_col)
    )
