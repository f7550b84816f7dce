"""Exact ranking within groups that are too large for a single task, such as all clients in a month.

The input rows are never sorted. They are counted per group and distinct value, the counts are ranked, and the ranks
are joined back. Any number of tied rows collapses to one count, and the join is broadcast or salted to handle skew.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.operators.joins import make_dimension_joiner
from tidebook.sources.scratch import checkpoint


class RankSpec(NamedTuple):
    """Specification for ranking a finite, numeric `value` within each `by` group.

    If set, `size` names an output column for the group size. Only rows matching the `counted` predicate count towards
    the ranking. Other rows get the rank of a counted row with the same value.
    """

    by: Sequence[str]
    value: str
    size: str | None = None
    counted: str = "true"


def with_ranks(
    df: DataFrame,
    rank_specs: Mapping[str, RankSpec],
    highest_first: bool = True,
    few_values: bool = False,
) -> DataFrame:
    """Add a rank column for each entry in `rank_specs`. The input is read twice, so checkpoint it first.

    Ties share a rank and leave gaps, a null in `by` forms its own group, and null values get a null rank.
    Set `few_values` only if the value type or range keeps cardinality low enough for one task to sort.
    """
    join_keys = [
        F.struct(
            F.array(
                F.lit(rank_col), *(F.col(name).cast("string") for name in spec.by)
            ).alias("group"),
            F.col(spec.value).alias("value"),
        )
        for rank_col, spec in rank_specs.items()
    ]
    counted_keys = F.array(
        *(
            F.when(F.expr(spec.counted), key)
            for spec, key in zip(rank_specs.values(), join_keys)
        )
    )
    counts_df = (
        df.select(F.inline(counted_keys))
        .where("value IS NOT NULL")
        .groupBy("group", "value")
        .count()
    )
    ranks_df = _rank_from_counts(
        counts_df, F.desc if highest_first else F.asc, few_values
    )
    join_ranks = make_dimension_joiner(ranks_df)
    for (rank_col, spec), join_key in zip(rank_specs.items(), join_keys):
        new_cols = [
            F.col("_rank").alias(rank_col),
            *([F.col("_size").alias(spec.size)] if spec.size else []),
        ]
        keyed_df = df.withColumn(
            "_standing",
            join_key.cast(ranks_df.schema["_standing"].dataType.simpleString()),
        )
        df = join_ranks(keyed_df, ["_standing"]).select(*df.columns, *new_cols)
    return df


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str,
    size: str | None = None,
    highest_first: bool = True,
) -> DataFrame:
    """Add a single rank column. See `with_ranks`."""
    return with_ranks(
        df, {rank_col: RankSpec(group_cols, value_col, size)}, highest_first
    )


def _rank_from_counts(counts_df: DataFrame, sort_order, few_values: bool) -> DataFrame:
    """Build the rank lookup table (`_standing`, `_rank`, `_size`) from the `count` per `group` and `value`."""

    def count_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
        ) - F.col("count")

    preceding = count_preceding("value", "group")
    size = F.sum("count").over(Window.partitionBy("group"))
    if not few_values:
        # Range partitioning balances distinct values across buckets despite skew. The checkpoint pins the sampled bounds.
        counts_df = checkpoint(
            counts_df.repartitionByRange("group", "value").withColumn(
                "bucket", F.spark_partition_id()
            )
        )
        buckets_df = counts_df.groupBy("group", "bucket").agg(
            F.sum("count").alias("count")
        )
        offsets_df = buckets_df.select(
            "group",
            "bucket",
            count_preceding("bucket", "group").alias("ahead"),
            size.alias("size"),
        )
        counts_df = counts_df.join(offsets_df, ["group", "bucket"])
        preceding = F.col("ahead") + count_preceding("value", "group", "bucket")
        size = F.col("size")
    return counts_df.select(
        F.struct("group", "value").alias("_standing"),
        (preceding + 1).alias("_rank"),
        size.alias("_size"),
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    places: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the rows with a rank of at most `places` in each group. Ties share a rank.

    Spark applies the limit within each input partition first, so only candidate rows are shuffled.
    """
    rank_expr = F.rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank_expr).where(F.col(rank_col) <= places)
