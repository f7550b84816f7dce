"""Write a corpus as raw token ids with a minimal perfect hash index, and fetch documents from it by key.

Tasks write the shards and index partitions (see `token_files`) directly to shared storage. The manifest is written last
and lists only the files from successful task attempts, so a store is committed atomically.
"""

import json
import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.corpus import sanitize_text
from tidebook.llm.token_files import (
    MANIFEST_FILE_NAME,
    StorageDirectory,
    TokenLocation,
    TokenReader,
    write_index_part,
)
from tidebook.llm.tokenizer import (
    ENCODING_CHUNK_BYTES,
    Vocabulary,
    pack_ids,
    load_vocabulary,
)
from tidebook.llm.words import (
    counts_to_offsets,
    in_chunks,
    to_list_array,
    slice_by_size,
)
from tidebook.operators.joins import join_dimension, get_shuffle_partitions
from tidebook.sources import files
from tidebook.sources.scratch import checkpoint_as_parquet

# Target number of keys per index partition, since each partition is built in a single task's memory.
KEYS_PER_PART = 1_000_000
# Reads of a hot key that is requested more often than this are split across tasks.
READS_PER_SLICE = 1_000
_TOKENS_PER_BATCH = 2_000_000


def write_token_store(
    docs: DataFrame,
    location: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Write each text's token ids, followed by `end_id`, to a new store in ascending doc_id order.

    `location` must be a shared directory with no existing store. Up to `shards` shards are written, by default one per
    shuffle partition. A null or empty text is stored as just `end_id`. Every row is written: rows with a null doc_id
    come first and are not indexed, and rows with a duplicate doc_id are adjacent, with only the first one indexed.
    Other columns are ignored, and empty input produces an empty store.

    Returns doc_id, shard, offset and length of the unindexed rows, which can be read with `read_tokens_at`.
    """
    spark = docs.sparkSession
    location = files.qualify_path(spark, location)
    if MANIFEST_FILE_NAME in files.list_names(spark, location):
        raise FileExistsError(f"{location} already holds a token store.")
    vocabulary = load_vocabulary(spark, tokenizer_file, end_id)
    entries = checkpoint_as_parquet(
        _write_shards(
            docs, location, vocabulary, end_id, shards or get_shuffle_partitions(docs)
        ),
        "entries",
    )
    shard_sizes = (
        entries.groupBy("shard", "file").agg(F.sum("n_tokens"), F.count("*")).collect()
    )
    shard_metadata = {
        shard: {"file": file, "tokens": tokens, "documents": rows}
        for shard, file, tokens, rows in shard_sizes
    }
    num_parts = max(
        get_shuffle_partitions(docs),
        math.ceil(
            sum(shard["documents"] for shard in shard_metadata.values()) / KEYS_PER_PART
        ),
    )
    index_files = dict(_write_index(entries, location, num_parts).collect())
    empty_shard = {"file": None, "tokens": 0, "documents": 0}
    manifest = {
        "id_type": vocabulary.id_type,
        "end_id": end_id,
        "shards": [
            shard_metadata.get(shard_id, empty_shard)
            for shard_id in range(max(shard_metadata, default=-1) + 1)
        ],
        "index": [index_files.get(part) for part in range(num_parts)],
    }
    files.create_text_atomically(
        spark, f"{location}/{MANIFEST_FILE_NAME}", json.dumps(manifest)
    )
    return _find_unindexed_entries(entries)


def fetch_tokens(keys: DataFrame, location: str, as_bytes: bool = False) -> DataFrame:
    """Return doc_id, start, n_tokens and token_ids for each row of `keys`, using only the store's files.

    `start` is the total token count of all preceding documents. `token_ids` is an array or, if `as_bytes` is set,
    packed little-endian uint32 values. Null and unknown keys are dropped, and duplicate keys produce duplicate rows.
    """
    spark = keys.sparkSession
    location = files.qualify_path(spark, location)
    num_parts = len(
        json.loads(files.read_text(spark, f"{location}/{MANIFEST_FILE_NAME}"))["index"]
    )

    def locate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenReader(location)
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            lookups = zip(doc_ids, reader.locate(doc_ids), batch["count"].to_pylist())
            if matches := [
                (doc_id, *position, count)
                for doc_id, position, count in lookups
                if position
            ]:
                yield pa.record_batch(
                    list(np.array(matches, np.int64).T),
                    ["doc_id", *TokenLocation._fields, "count"],
                )

    # Repartition by index partition and then by shard, so each task opens few files and reads them sequentially.
    key_counts = (
        keys.select(F.col("doc_id").cast("long")).dropna().groupBy("doc_id").count()
    )
    token_locations = (
        key_counts.withColumn("part", _index_partition_id(num_parts))
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(
            locate_keys, "doc_id long, shard long, offset long, length long, count long"
        )
    )
    return read_tokens_at(_plan_reads(token_locations), location, as_bytes)


def read_tokens_at(
    token_locations: DataFrame, location: str, as_bytes: bool = False
) -> DataFrame:
    """Read the tokens for each row of doc_id, shard, offset and length. The output schema matches `fetch_tokens`."""
    location = files.qualify_path(token_locations.sparkSession, location)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenReader(location)
        for batch in batches:
            for chunk in (
                batch[rows]
                for rows in slice_by_size(batch["length"].to_numpy(), _TOKENS_PER_BATCH)
            ):
                shards, offsets, lengths = positions = np.array(
                    [chunk[name].to_numpy() for name in TokenLocation._fields]
                )
                ids = np.concatenate(
                    [
                        reader.read(TokenLocation(*position))
                        for position in positions.T.tolist()
                    ]
                ).astype("<u4")
                token_ids = (
                    pack_ids(ids, lengths)
                    if as_bytes
                    else to_list_array(ids.view("<i4"), lengths)
                )
                columns = {
                    "start": reader.shard_starts[shards] + offsets,
                    "n_tokens": lengths,
                    "token_ids": token_ids,
                }
                yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    return token_locations.select("doc_id", *TokenLocation._fields).mapInArrow(
        read_batches, schema
    )


def _find_unindexed_entries(entries: DataFrame) -> DataFrame:
    position = F.struct("shard", "offset")
    duplicate_ids = (
        entries.groupBy("doc_id")
        .agg(F.min(position).alias("first"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    duplicates = (
        join_dimension(entries, duplicate_ids, ["doc_id"], "inner")
        .where(position != F.col("first"))
        .select(entries.columns)
    )
    return (
        duplicates.union(entries.where("doc_id IS NULL"))
        .withColumnRenamed("n_tokens", "length")
        .drop("file")
    )


def _plan_reads(token_locations: DataFrame) -> DataFrame:
    """Repeat each location `count` times, in file order within a partition. Hot keys are salted to avoid skew."""
    slice_starts = F.sequence(
        F.lit(0).cast("long"), F.col("count") - 1, F.lit(READS_PER_SLICE)
    )
    sliced = token_locations.withColumn("first", F.explode(slice_starts)).repartition(
        get_shuffle_partitions(token_locations), "shard", "first"
    )
    copies = F.array_repeat(
        F.lit(0),
        F.least(F.col("count") - F.col("first"), F.lit(READS_PER_SLICE)).cast("int"),
    )
    ordered = sliced.sortWithinPartitions("shard", "offset")
    return ordered.withColumn("copy", F.explode(copies)).select(
        "doc_id", *TokenLocation._fields
    )


def _index_partition_id(num_parts: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_parts).cast("int")


def _write_shards(
    docs: DataFrame, location: str, vocabulary: Vocabulary, end_id: int, num_shards: int
) -> DataFrame:
    """Write one shard per doc_id range and return doc_id, shard, file, offset and n_tokens for every row."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = vocabulary.encoder()
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        file_name, file = StorageDirectory(location).create("shards", shard, ".bin")
        with file:
            for chunk in in_chunks(chain([first_batch], batches), ENCODING_CHUNK_BYTES):
                ids, counts = encoder.encode(chunk["text"], end_id)
                file.write(ids)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shard": np.full(len(chunk), shard, np.int32),
                        "file": pa.repeat(file_name, len(chunk)),
                        "offset": tokens_written + counts_to_offsets(counts)[:-1],
                        "n_tokens": counts,
                    }
                )
                tokens_written += len(ids)

    # The input partition id breaks ties between duplicate rows, so a range boundary can fall between them.
    sort_keys = ("doc_id", F.xxhash64("text"), "origin")
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
    )
    partitioned = texts.repartitionByRange(num_shards, *sort_keys)
    ordered = partitioned.sortWithinPartitions(*sort_keys).select(
        "doc_id", sanitize_text().alias("text")
    )
    return ordered.mapInArrow(
        write_shard, "doc_id long, shard int, file string, offset long, n_tokens long"
    )


def _write_index(entries: DataFrame, location: str, num_parts: int) -> DataFrame:
    """Write one perfect hash per index partition and return each partition's id and file name."""

    def write_partition(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": [key[0]],
                "file": [
                    write_index_part(StorageDirectory(location), key[0].as_py(), rows)
                ],
            }
        )

    first_entry = F.min(F.struct("shard", "offset", "n_tokens")).alias("first")
    deduplicated = entries.dropna(subset="doc_id").groupBy("doc_id").agg(first_entry)
    index_entries = deduplicated.select(
        "doc_id", "first.*", _index_partition_id(num_parts).alias("part")
    )
    return index_entries.groupBy("part").applyInArrow(
        write_partition, "part int, file string"
    )
