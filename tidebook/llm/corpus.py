"""Shared helpers for document tables: reading them, building row keys and joining results back."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.llm.key_filter import flag_possible_matches
from tidebook.llm.words import CHUNK_BYTES
from tidebook.operators.joins import (
    estimate_size_bytes,
    join_dimension,
    prepare_dimension,
)
from tidebook.sources.scratch import checkpoint_as_parquet

# Spark does not create input splits smaller than this.
MIN_SPLIT_BYTES = 4 * 1024 * 1024

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small to provide one input split per core."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores, "doc_id")
        if estimate_size_bytes(docs) < num_cores * MIN_SPLIT_BYTES
        else docs
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the session's Arrow batches to about `CHUNK_BYTES`, or a single row if that is larger.

    Spark's default batches hold 10,000 rows. The JVM and the Python worker each keep a batch off-heap, and the arrays
    derived from it are many times its size.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD. All operators read text in this form."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key() -> Column:
    """Return a composite key that identifies a row even if its id is null or not unique. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{base_name}{suffix}") not in existing_names
    )


def enrich_with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join `df` to the `key` column of `lookup` and add the columns returned by `derive_columns`.

    `derive_columns` receives the matching row as a struct, or null if unmatched. Columns of the same name are replaced.
    If `lookup` is too large to broadcast, hot keys are salted. They are detected in `df` or, when that is expensive to
    rescan, in the `key` column of `keys_like`.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "found")
    struct_lookup = lookup.select(
        F.col("key").alias(key_col),
        F.struct(*lookup.drop("key").columns).alias(match_col),
    )
    if keys_like is not None:
        keys_like = keys_like.select(F.col("key").alias(key_col))
    joined = join_dimension(
        df.select(key.alias(key_col), "*"),
        struct_lookup,
        [key_col],
        keys_like=keys_like,
    )
    return joined.withColumns(derive_columns(F.col(match_col))).drop(key_col, match_col)


def enrich_with_sparse_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Variant of `enrich_with_lookup` for when most rows have no match.

    If the join needs a shuffle, a Bloom filter lets nearly all unmatched rows bypass it.
    """
    lookup = checkpoint_as_parquet(lookup, "annotations")
    if prepare_dimension(lookup)[1]:
        return enrich_with_lookup(df, key, lookup, derive_columns)
    key_col = unique_column_name(df, "key")
    flag_col = unique_column_name(df, "possible")
    flagged = flag_possible_matches(
        df.withColumn(key_col, key),
        lookup.select(F.col("key").alias(key_col)),
        key_col,
        flag_col,
    )
    candidates, unmatched = (
        flagged.where(F.col(flag_col) == flag).drop(key_col, flag_col)
        for flag in (True, False)
    )
    null_match = F.lit(None).cast(lookup.drop("key").schema)
    return enrich_with_lookup(candidates, key, lookup, derive_columns).union(
        unmatched.withColumns(derive_columns(null_match))
    )


def _prefilter_by_keys(
    docs: DataFrame, keys: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Return the rows that may match `keys`, any known not to, and the keys, each with its `row_key` in `key_col`.

    A small key set is broadcast without prefiltering, and the second result is None. A larger one needs a shuffle, so
    a Bloom filter is used to keep nearly all non-matching rows out of it.
    """
    keyed, (keys, is_small) = docs.withColumn(key_col, row_key()), prepare_dimension(
        keys.select(F.col("key").alias(key_col))
    )
    if is_small:
        return keyed, None, keys
    keys = checkpoint_as_parquet(keys, "keys")
    flag_col = unique_column_name(docs, "possible")
    flagged = flag_possible_matches(keyed, keys, key_col, flag_col)
    return (
        flagged.where(F.col(flag_col)).drop(flag_col),
        flagged.where(~F.col(flag_col)).drop(flag_col),
        keys,
    )


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `row_key` is not in the `key` column of `keys`."""
    key_col = unique_column_name(docs, "key")
    candidates, unmatched, excluded_keys = _prefilter_by_keys(docs, keys, key_col)
    remaining = candidates.join(excluded_keys, key_col, "left_anti").drop(key_col)
    return remaining if unmatched is None else remaining.union(unmatched.drop(key_col))


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `row_key` in the `key` column of `keys`."""
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")

    def deduplicate(df: DataFrame) -> DataFrame:
        # Spark drops duplicates within each input partition before the shuffle.
        row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(F.lit(0)))
        return (
            df.withColumn(row_number_col, row_number)
            .where(F.col(row_number_col) == 1)
            .drop(row_number_col)
        )

    candidates, unmatched, selected_keys = _prefilter_by_keys(docs, keys, key_col)
    if unmatched is None:
        return deduplicate(candidates.join(selected_keys, key_col, "left_semi")).drop(
            key_col
        )
    # A semi join would be pushed below the window, and its shuffle would send all duplicates of a row to one task.
    return deduplicate(candidates).join(selected_keys.distinct(), key_col).drop(key_col)


def join_texts(keyed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the document `text` to `keyed_df`, whose `key` is a `row_key` of `docs`. Scans `keyed_df` twice."""
    texts = select_one_row_per_key(docs.select("doc_id", "text"), keyed_df)
    return keyed_df.join(
        texts.select(row_key().alias("key"), sanitize_text().alias("text")), "key"
    )


def deterministic_random(*columns: Column | str) -> Column:
    """Hash `columns` to a reproducible pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53
