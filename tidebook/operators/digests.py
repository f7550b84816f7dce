"""Checksums for sets of rows. They are sums of row hashes, so they are independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType


def to_comparable_column(df: DataFrame, column_name: str) -> Column:
    """Return a hashable, orderable form of a column. Nested types are serialised to JSON so their nulls are visible."""
    is_atomic = isinstance(df.schema[column_name].dataType, AtomicType)
    return (
        F.col(column_name)
        if is_atomic
        else F.to_json(
            column_name, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        )
    )


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of each row, cast to a decimal wide enough to sum without overflow.

    Spark's hash skips nulls, so null flags are included to detect a value shifting to an adjacent column.
    """
    hash_inputs = (
        expr
        for name in columns
        for expr in (F.isnull(name), to_comparable_column(df, name))
    )
    return F.xxhash64(*hash_inputs).cast("decimal(28,0)")
