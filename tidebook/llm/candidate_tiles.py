"""Partition LSH band buckets into bounded-size tasks that verify every candidate pair without materialising the pairs.

Texts that share a band bucket are candidates. Each is assigned to one *block*, chosen so that colliding texts tend to
share it. Every pair of blocks that share a bucket forms a *tile*, which one task compares with a matrix product. A pair
belongs to exactly one tile however many bands it shares, and a skewed bucket is split into many normal-sized tiles.

A cluster spanning several blocks would still have quadratic cost, so its texts are first compared with one
representative, and those similar enough form its *core*. Texts in the same core are never compared with each other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tidebook.llm.corpus import join_texts
from tidebook.llm.exact_jaccard import jaccard_matrix
from tidebook.llm.words import fold
from tidebook.operators.joins import join_dimension, get_shuffle_partitions
from tidebook.sources.scratch import checkpoint, checkpoint_as_parquet

# Target block size in n-grams or texts, whichever is reached first. This bounds the memory used per tile.
BLOCK_NGRAMS, BLOCK_TEXTS = 500_000, 500
# If that exceeds a task's share of the candidates, blocks shrink by up to this factor to maintain parallelism.
MAX_SHRINKING = 4

_NO_CORE = -1


def find_candidates(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the `texts` that share a bucket, with their normalised `text`, shared `buckets` and cluster `anchor`.

    A text's anchor is the largest bucket of any text it collides with, which groups near-duplicates under one anchor.
    Any choice would be correct; this one reduces the number of tiles. `company` is the total size of the text's shared
    buckets and is highest for representative texts.
    """
    bucket_members = texts.select(F.explode("bands").alias("bucket"), "node")
    bucket_sizes = bucket_members.groupBy("bucket").count().where(F.col("count") > 1)
    node_stats = (
        join_dimension(bucket_members, bucket_sizes, ["bucket"], "inner")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("company"),
            F.max(F.struct("count", "bucket")).alias("largest"),
        )
    )
    node_buckets = (
        checkpoint(node_stats)
        .withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
    )
    bucket_anchors = node_buckets.groupBy("bucket").agg(F.max("largest").alias("met"))
    anchored = (
        join_dimension(node_buckets, bucket_anchors, ["bucket"], "inner")
        .groupBy("node", "company")
        .agg(
            F.max("met")["bucket"].alias("anchor"),
            F.collect_list("bucket").alias("buckets"),
        )
        .join(texts.select("node", "key", "copies", "size"), "node")
    )
    normalised_text = F.arrow_udf(fold, "string")("text")
    return checkpoint_as_parquet(
        join_texts(checkpoint(anchored), docs).withColumn("text", normalised_text),
        "candidates",
    )


def find_cores(candidates: DataFrame, ngram: int, min_similarity: float) -> DataFrame:
    """Find the texts in multi-block clusters with at least `min_similarity` to their cluster's representative.

    Returns `node`, `copies` and `core`, where `core` is the representative's node id.
    """
    representative = F.max_by("node", F.struct("company", "key")).alias("core")
    large_clusters = (
        candidates.groupBy("anchor")
        .agg(_required_block_count(candidates), representative)
        .where(F.col("blocks") > 1)
    )
    is_representative = F.col("node") == F.col("core")
    block_indices = F.when(
        is_representative, F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(_block_index()))

    def filter_core_members(block: pa.Table) -> pa.Table:
        representative_idx = np.flatnonzero(
            block["node"].to_numpy() == block["core"].to_numpy()
        )
        similarities = jaccard_matrix(
            block["text"], representative_idx, np.arange(len(block)), ngram
        )[0]
        return block.select(["node", "copies", "core"]).filter(
            similarities >= min_similarity
        )

    members = join_dimension(candidates, large_clusters, ["anchor"], "inner")
    blocks = members.select(
        "node", "copies", "core", "text", F.explode(block_indices).alias("slice")
    ).groupBy("core", "slice")
    return checkpoint(
        blocks.applyInArrow(
            filter_core_members, "node long, copies long, core long"
        ).distinct()
    )


def group_by_tile(candidates: DataFrame, cores: DataFrame | None = None) -> GroupedData:
    """Group candidates by tile for `tile_links`. A text is replicated only to tiles where it has a candidate match."""
    with_cores = candidates.withColumn("core", F.lit(_NO_CORE))
    if cores is not None:
        with_cores = candidates.join(
            cores.select("node", "core"), "node", "left"
        ).fillna(_NO_CORE, "core")
    large_groups = (
        with_cores.groupBy("anchor", "core")
        .agg(_required_block_count(candidates))
        .where(F.col("blocks") > 1)
    )
    block_id = F.xxhash64("anchor", "core", _block_index()).alias("block")
    assignments = checkpoint(
        join_dimension(with_cores, large_groups, ["anchor", "core"]).select(
            "node", "core", block_id, "buckets"
        )
    )
    assignments = assignments.withColumn("bucket", F.explode("buckets")).drop("buckets")

    # Collect blocks rather than texts per bucket, grouped by core, so that a text can skip its own core in one step.
    bucket_blocks = assignments.groupBy(
        "bucket", F.col("core").alias("other_core")
    ).agg(F.sort_array(F.collect_set("block")).alias("others"))
    needs_comparison = (F.col("core") == _NO_CORE) | (
        F.col("core") != F.col("other_core")
    )
    collisions = join_dimension(assignments, bucket_blocks, ["bucket"], "inner").where(
        needs_comparison
    )
    target_blocks = collisions.groupBy("node", "block").agg(
        F.array_distinct(F.flatten(F.collect_set("others"))).alias("others")
    )
    replicated = candidates.join(target_blocks, "node").withColumn(
        "other", F.explode("others")
    )
    tile_key = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    return replicated.select(
        *tile_key, "block", "node", "key.doc_id", "copies", "text"
    ).groupBy("low", "high")


def tile_links(
    tile: pa.Table, ngram: int, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left row index, right row index and exact Jaccard similarity of each pair that meets `threshold`."""
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    jaccard = jaccard_matrix(tile["text"], left, right, ngram)
    matches = np.nonzero(
        np.triu(jaccard >= threshold, 1) if low[0] == high[0] else jaccard >= threshold
    )
    return left[matches[0]], right[matches[1]], jaccard[matches]


def _required_block_count(candidates: DataFrame) -> Column:
    """Return an aggregate expression for the number of `blocks` to split a group of candidates into."""
    load = F.sum(F.greatest("size", F.lit(BLOCK_NGRAMS // BLOCK_TEXTS)))
    load_per_task = (candidates.agg(load).first()[0] or 0) // get_shuffle_partitions(
        candidates
    )
    return F.ceil(
        load / min(max(load_per_task, BLOCK_NGRAMS // MAX_SHRINKING), BLOCK_NGRAMS)
    ).alias("blocks")


def _block_index() -> Column:
    return F.pmod(F.xxhash64("key"), F.coalesce("blocks", F.lit(1)))
