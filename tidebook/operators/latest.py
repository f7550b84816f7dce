"""Deduplicate to one row per key with an aggregate, so partial aggregation shrinks hot keys before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Order,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    key_and_order_cols = {*key, *(col for col in order_by if isinstance(col, str))}
    order_cols = [
        col if isinstance(col, str) else col.alias(f"_order_{i}")
        for i, col in enumerate(order_by)
    ]
    row_struct = F.struct(
        *order_cols, *(name for name in df.columns if name not in key_and_order_cols)
    )
    deduplicated_df = df.groupBy(*key).agg(agg_func(row_struct).alias("_row"))
    return deduplicated_df.select(
        *(name if name in key else f"_row.{name}" for name in df.columns)
    )


def last_per_key(df: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Return the last row for each key in ascending `order_by` order, with nulls sorted first.

    The remaining columns break ties from left to right, so the result never depends on input order.
    """
    return _select_row_per_key(df, key, order_by, F.max)


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row for each key, using the same ordering as `last_per_key`."""
    return _select_row_per_key(df, key, order_by, F.min)


def filter_to_latest(df: DataFrame, column: str) -> DataFrame:
    """Return the rows with the maximum value of `column`, such as the latest extract of a table."""
    return df.where(F.col(column) == df.agg(F.max(column)).scalar())
