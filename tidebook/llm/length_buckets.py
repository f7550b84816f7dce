"""Build training batches that minimise padding for a given number of length buckets."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.corpus import (
    unique_column_name,
    deterministic_random,
    small_batches,
    sanitize_text,
)
from tidebook.llm.tokenizer import ENCODING_CHUNK_BYTES, pack_ids, load_vocabulary
from tidebook.llm.words import counts_to_offsets, in_chunks, concat_ranges
from tidebook.operators.joins import get_shuffle_partitions
from tidebook.sources.scratch import checkpoint_as_parquet

# The end-of-text token of the default vocabulary.
END_OF_TEXT = 50256
# Using many slices with equal token counts balances the load across tasks.
SLICES_PER_TASK = 32
# Slices below this size are cheap to process and never count as skewed, even if they dominate a small table.
_MIN_SKEW_TOKENS = 20_000


@dataclass(frozen=True)
class BatchingConfig:
    """Batching limits: `max_length` tokens per sequence, `buckets` padded lengths, `token_budget` padded tokens per batch."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65536

    def __post_init__(self):
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "There must be a bucket, and the longest sequence must fit the token budget."
            )


def pack_documents(
    docs: DataFrame,
    config: BatchingConfig = BatchingConfig(),
    tokenizer_file: str | None = None,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Tokenise every document and assign each of its sequences to a batch slot.

    The output has the columns of `build_token_sequences` and `assign_batches`. No tokens are dropped. A null or empty
    text produces one sequence containing only `end_id`. Duplicate rows and rows with a null id are packed normally,
    other columns are ignored, and empty input gives empty output.
    """
    with small_batches(docs.sparkSession):
        sequences_df = checkpoint_as_parquet(
            build_token_sequences(docs, config.max_length, tokenizer_file, end_id),
            "sequences",
        )
    return assign_batches(sequences_df, config, shuffle_by=("doc_id", "piece"))


def build_token_sequences(
    docs: DataFrame,
    max_length: int,
    tokenizer_file: str | None = None,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Tokenise each text, append `end_id` and split the result into pieces of at most `max_length` tokens.

    The output columns are doc_id, piece, n_tokens and token_ids. `token_ids` holds little-endian unsigned integers:
    two bytes each, or four if the vocabulary needs them.
    """
    vocabulary = load_vocabulary(docs.sparkSession, tokenizer_file, end_id)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for chunk in in_chunks(batches, ENCODING_CHUNK_BYTES):
            token_ids, token_counts = encoder.encode(chunk["text"], end_id)
            piece_counts = -(-token_counts // max_length)
            doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(token_counts), piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "n_tokens": lengths.astype(np.int32),
                    "token_ids": pack_ids(token_ids, lengths),
                }
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        tokenise, "doc_id long, piece int, n_tokens int, token_ids binary"
    )


def find_optimal_boundaries(
    histogram: Mapping[int, int], num_buckets: int
) -> list[int]:
    """Return up to `num_buckets` padded lengths that minimise total padding for a histogram of sequence lengths."""
    if not histogram:
        return []
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    num_buckets = min(num_buckets, len(lengths))
    # cost[k, j] is the minimum padded size of the j shortest lengths in k buckets; the last bucket begins at start[k, j].
    cost = np.full((num_buckets + 1, len(lengths) + 1), 2**62, np.int64)
    cost[0, 0] = 0
    start = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        start[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1, initial=2**62)
    boundaries, end = [], len(lengths)
    for k in range(num_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = start[k, end]
    return boundaries[::-1]


def assign_batches(
    sequences_df: DataFrame,
    config: BatchingConfig = BatchingConfig(),
    shuffle_by: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Add bucket, padded_length, batch_id and slot based on `n_tokens`, replacing any columns with those names.

    Batch ids are consecutive from 0, and every batch except the last in each bucket is full. Rows within a bucket are
    in a deterministic pseudo-random order keyed on `shuffle_by`; rows with the same key and length get nearby slots.
    A null or zero length counts as one token, and a length above `max_length` raises ValueError. The input is read
    four times and must return its rows in the same order each time, as a materialised table does.
    """
    length = F.greatest("n_tokens", F.lit(1))
    histogram = dict(
        sequences_df.groupBy(F.least(length, F.lit(config.max_length + 1)))
        .count()
        .collect()
    )
    if max(histogram, default=0) > config.max_length:
        raise ValueError(
            f"A sequence is longer than {config.max_length} tokens; cut it first."
        )
    bucket = _bucket_for_length(
        length,
        histogram,
        config,
        SLICES_PER_TASK * get_shuffle_partitions(sequences_df),
    )

    # One bucket may hold most rows, so rank within slices of the random order and add each slice's cumulative offset.
    partition_col, offset_col, rank_col = (
        unique_column_name(sequences_df, base_name)
        for base_name in ("cell", "ahead", "rank")
    )
    sort_key = deterministic_random(*shuffle_by, "n_tokens")
    slice_number = F.floor(sort_key * bucket["slices"])
    slice_key = F.struct(bucket["number"].alias("bucket"), slice_number.alias("slice"))
    salted_df = sequences_df.withColumn(
        partition_col,
        slice_key.withField(
            "share", _slice_salt(sequences_df, slice_key, bucket["length"])
        ),
    )
    bucket_window = Window.partitionBy(f"{partition_col}.bucket").orderBy(partition_col)
    offsets_df = (
        salted_df.groupBy(partition_col)
        .count()
        .select(
            partition_col,
            (F.sum("count").over(bucket_window) - F.col("count")).alias(offset_col),
        )
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy(partition_col).orderBy(sort_key, *shuffle_by)
        )
        - 1
    )
    # The join and the window use the same key, so the sequences are shuffled only once.
    ranked_df = salted_df.join(offsets_df, partition_col).withColumn(
        rank_col, F.col(offset_col) + local_rank
    )
    batch_columns = {
        "bucket": bucket["number"],
        "padded_length": bucket["length"],
        "batch_id": bucket["first_batch"]
        + F.call_function("div", F.col(rank_col), bucket["capacity"]),
        "slot": (F.col(rank_col) % bucket["capacity"]).cast("int"),
    }
    return ranked_df.withColumns(batch_columns).drop(
        partition_col, offset_col, rank_col
    )


def _slice_salt(
    sequences_df: DataFrame, slice_key: Column, padded_length: Column
) -> Column:
    """Return a salt that splits slices skewed by duplicate rows, or 0 for rows in other slices.

    Duplicate rows differ only in their input position, so the salt is derived from it. Unlike a random salt, it is
    stable across task retries.
    """
    num_partitions = get_shuffle_partitions(sequences_df)
    # Safe to collect: the number of slices is bounded by the configuration.
    tokens_by_slice = dict(
        sequences_df.groupBy(slice_key).agg(F.sum(padded_length)).collect()
    )
    skew_threshold = max(
        sum(tokens_by_slice.values()) / num_partitions / 4, _MIN_SKEW_TOKENS
    )
    skewed_slices = [
        f"{bucket} {slice_number}"
        for (bucket, slice_number), count in tokens_by_slice.items()
        if count > skew_threshold
    ]
    if not skewed_slices:
        return F.lit(0)
    is_skewed = F.concat_ws(" ", slice_key.bucket, slice_key.slice).isin(skewed_slices)
    num_salts = SLICES_PER_TASK * num_partitions // len(skewed_slices)
    return is_skewed.cast("int") * F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), num_salts
    )


def _bucket_for_length(
    length: Column,
    histogram: Mapping[int, int],
    config: BatchingConfig,
    num_slices: int,
) -> Column:
    """Return a struct of the bucket's number, padded length, batch size, first batch id and share of `num_slices`."""
    boundaries = find_optimal_boundaries(histogram, config.buckets) or [
        config.max_length
    ]
    sequence_counts = np.zeros(len(boundaries), np.int64)
    np.add.at(
        sequence_counts,
        np.searchsorted(boundaries, list(histogram)),
        np.fromiter(histogram.values(), np.int64),
    )
    padded_tokens = sequence_counts * boundaries
    batch_sizes = config.token_budget // np.array(boundaries)
    values_by_field = {
        "number": range(len(boundaries)),
        "length": boundaries,
        "capacity": batch_sizes,
        "first_batch": counts_to_offsets(-(-sequence_counts // batch_sizes)),
        "slices": np.ceil(padded_tokens / max(padded_tokens.sum(), 1) * num_slices),
    }
    fields = (
        [F.lit(value).alias(name) for value in values]
        for name, values in values_by_field.items()
    )
    buckets = map(F.struct, *fields)
    return F.filter(F.array(*buckets), lambda bucket: bucket["length"] >= length)[0]
