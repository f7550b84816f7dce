"""Skew-aware joins for fact tables in which a hot key, such as the busiest adviser, holds a large share of the rows."""

import itertools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tidebook.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Per-row and per-value overhead in a broadcast hash table, excluding string and binary content.
ROW_BYTES, VALUE_BYTES = 48, 8
# Keys are counted per hash bucket, which keeps the result small regardless of key cardinality.
BUCKETS_PER_TASK = 16


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that is usually small, but may grow with the data.

    The dimension is broadcast if Spark's size estimate or, failing that, its measured size is small enough.
    Otherwise the join is salted. `how` is 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    return make_dimension_joiner(dimension)(facts, on, how, keys_like)


def make_dimension_joiner(dimension: DataFrame) -> Callable[..., DataFrame]:
    """Return a reusable `join_dimension` function for a dimension that is computed and measured only once."""
    dimension, is_broadcast = prepare_dimension(dimension)

    def join(
        facts: DataFrame,
        on: Sequence[str],
        how: str = "left",
        keys_like: DataFrame | None = None,
    ) -> DataFrame:
        return (
            facts.join(dimension, list(on), how)
            if is_broadcast
            else salted_join(facts, dimension, on, how, keys_like)
        )

    return join


def prepare_dimension(dimension: DataFrame) -> tuple[DataFrame, bool]:
    """Run the size check of `join_dimension`, returning the join-ready dimension and whether it will be broadcast."""
    threshold = (
        dimension.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold <= 0:
        return dimension, False
    if estimate_size_bytes(dimension) <= threshold:
        return F.broadcast(dimension), True
    size_observation = Observation()
    row_bytes = ROW_BYTES + _estimate_value_bytes(F.struct("*"), dimension.schema)
    dimension = checkpoint(
        dimension.observe(size_observation, F.sum(row_bytes).alias("bytes"))
    )
    can_broadcast = (size_observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES
    return F.broadcast(dimension) if can_broadcast else dimension, can_broadcast


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of `facts` to spread it over several tasks.

    Only dimension rows in hot buckets are replicated. Detecting those buckets takes an extra scan of the fact keys.
    If that is expensive, checkpoint the facts, or pass a cheaper DataFrame with the same hot keys as `keys_like`.
    """
    bucket = _hash_bucket(facts, on)
    hot_buckets = _find_hot_buckets(facts if keys_like is None else keys_like, bucket)
    if not hot_buckets:
        return facts.join(dimension, list(on), how)
    salt_counts = F.expr(
        f"map({', '.join(f'{bucket_id}, {salt_count}' for bucket_id, salt_count in hot_buckets.items())})"
    )
    num_salts = F.when(bucket.isin(*hot_buckets), salt_counts[bucket]).otherwise(1)
    # The partition ID separates identical rows and, unlike a random number, is stable across task retries. The first
    # column, usually an ID, spreads the rows within a partition; all other columns can still be pruned.
    salt_hash = F.xxhash64(F.spark_partition_id(), facts[0])
    existing_columns = {name.lower() for name in (*facts.columns, *dimension.columns)}
    salt_column = next(
        name
        for suffix in itertools.count()
        if (name := f"_salt{suffix or ''}") not in existing_columns
    )
    salted_facts = facts.withColumn(
        salt_column, F.pmod(salt_hash, num_salts).cast("int")
    )
    replicated_dimension = dimension.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [*on, salt_column], how).drop(
        salt_column
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _hash_bucket(df: DataFrame, key: Sequence[str]) -> Column:
    """Return the hash bucket of a key, after casting its columns to their types in `df`."""
    typed_columns = (
        F.col(name).cast(df.schema[name].dataType.simpleString()) for name in key
    )
    return F.pmod(
        F.xxhash64(*typed_columns), BUCKETS_PER_TASK * get_shuffle_partitions(df)
    ).cast("int")


def _find_hot_buckets(df: DataFrame, bucket: Column) -> dict[int, int]:
    """Map each bucket with over half an average task's rows to the salt count that splits it into quarter-task slices."""
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    rows_per_task = sum(bucket_counts.values()) / get_shuffle_partitions(df)
    return {
        bucket_id: math.ceil(4 * count / rows_per_task)
        for bucket_id, count in bucket_counts.items()
        if count > rows_per_task / 2
    }


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    zero = F.lit(0).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        content_bytes = F.octet_length(F.to_json(value))
    else:
        return F.lit(VALUE_BYTES)
    return VALUE_BYTES + F.coalesce(content_bytes, zero)
