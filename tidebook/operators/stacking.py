"""Helpers for unioning DataFrames and creating them from literal rows."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    first, *rest = dfs = list(dfs)
    # Spark re-analyses the plan at every union, so a balanced tree is much faster than a linear chain.
    return (
        union_all(dfs[: len(dfs) // 2]).unionByName(union_all(dfs[len(dfs) // 2 :]))
        if rest
        else first
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan. Unlike `createDataFrame`, this needs no Python workers."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(f"array<struct<{schema}>>"))
    )


def create_df_via_json(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows of strings and numbers, sent to the JVM as a single JSON literal.

    Use this instead of `create_literal_df` for up to a few thousand rows.
    """
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )
