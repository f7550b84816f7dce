"""Self-join of documents on the Jaccard similarity of their word n-gram sets, using MinHash LSH.

Exact duplicates are first collapsed into one distinct *text*. Texts are shuffled by their band hashes (`minhash`), and
candidates that share a band hash are verified against their full n-gram sets (`candidate_tiles`).

Words are case-insensitive runs of letters and digits. A text with fewer than `ngram` words forms a single n-gram, and
long texts are never truncated. Null is treated as an empty text, and texts without words match only their exact
duplicates.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.candidate_tiles import (
    find_candidates,
    find_cores,
    tile_links,
    group_by_tile,
)
from tidebook.llm.components import connected_components, relabel
from tidebook.llm.corpus import (
    select_one_row_per_key,
    row_key,
    exclude_keys,
    sanitize_text,
)
from tidebook.llm.minhash import choose_banding, sketch
from tidebook.operators.joins import join_dimension
from tidebook.sources.scratch import checkpoint, checkpoint_as_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Texts are linked when their Jaccard similarity is at least `threshold`. A pair exactly at the threshold is found
    with probability `recall`, and more similar pairs with a higher probability.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192


class TextPairs(NamedTuple):
    """Result of the similarity join.

    `pairs` (left_id, right_id, jaccard) holds the similar pairs of representative documents. `members` (doc_id,
    representative_id) maps each document to the representative of its exact duplicates.
    """

    pairs: DataFrame
    members: DataFrame


def assign_similarity_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, class_id and n_links for each row of `docs`.

    A class is a connected component of the similarity graph, identified by its lowest doc_id. `n_links` counts the
    other rows that meet the threshold, including exact duplicates and repeated rows. Rows with a null id are clustered
    normally, but are ignored when choosing the class_id. Other columns are ignored, and empty input gives empty output.
    """
    # By the triangle inequality, texts within half the allowed Jaccard distance of a third are linked to each other.
    classified_df = _assign_row_classes(
        docs, config, core_closeness=(1 + config.threshold) / 2
    )
    return classified_df.select(
        "key.doc_id", F.col("first.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest doc_id in each similarity class, with all its columns.

    If that row is repeated, only one copy is kept.
    """
    # Texts that are linked to a third share its class, whether or not they are linked to each other.
    duplicates_df = _assign_row_classes(
        docs, config, core_closeness=config.threshold
    ).where(F.col("n_links") > 0)
    key_counts_df = checkpoint(
        duplicates_df.groupBy(
            "key", (F.col("key") == F.col("first")).alias("stays")
        ).count()
    )
    retained_df = exclude_keys(
        docs, key_counts_df.where(~F.col("stays") | (F.col("count") > 1))
    )
    repeated_keys_df = key_counts_df.where(F.col("stays") & (F.col("count") > 1))
    return (
        retained_df
        if repeated_keys_df.isEmpty()
        else retained_df.union(select_one_row_per_key(docs, repeated_keys_df))
    )


def similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> TextPairs:
    """Return all similar pairs of distinct texts, with each text represented by its lowest doc_id.

    A cluster of n near-duplicates produces about n^2/2 pairs, so prefer `assign_similarity_classes` unless the pairs
    themselves are needed.
    """
    sketches_df = _sketch_documents(docs, config)
    texts_df = _deduplicate_texts(sketches_df)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, jaccard = tile_links(tile, config.ngram, config.threshold)
        return pa.table(
            {
                "a": tile["doc_id"].take(left),
                "b": tile["doc_id"].take(right),
                "jaccard": jaccard,
            }
        )

    links_df = group_by_tile(find_candidates(texts_df, docs)).applyInArrow(
        find_tile_pairs, "a long, b long, jaccard double"
    )
    sorted_ids = F.sort_array(F.array("a", "b"))
    pairs_df = links_df.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
    )
    representatives_df = texts_df.select(
        "digest", F.col("key.doc_id").alias("representative_id")
    )
    return TextPairs(
        pairs_df,
        join_dimension(sketches_df, representatives_df, ["digest"]).select(
            "key.doc_id", "representative_id"
        ),
    )


def _min_key() -> Column:
    return F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]


def _sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute key, digest, size and bands for each document. This is the only pass that tokenises all documents."""
    banding = choose_banding(config.threshold, config.recall, config.max_hashes)
    sketches_df = docs.select(
        row_key().alias("key"),
        F.unhex(F.md5(sanitize_text())).alias("digest"),
        sketch(sanitize_text(), config.ngram, banding).alias("sketch"),
    )
    return checkpoint_as_parquet(
        sketches_df.select("key", "digest", "sketch.*"), "sketches"
    )


def _deduplicate_texts(sketches_df: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its lowest row key, row count (`copies`) and surrogate id (`node`)."""
    texts_df = sketches_df.groupBy("digest", "size", "bands").agg(
        _min_key().alias("key"), F.count("*").alias("copies")
    )
    return checkpoint_as_parquet(
        texts_df.withColumn("node", F.monotonically_increasing_id()), "texts"
    )


def _summarise_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return each linked text's number of linked rows and lowest reachable node id within this tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    roots = nodes.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _cluster_linked_texts(
    candidates_df: DataFrame, config: SimilarityConfig, core_closeness: float
) -> DataFrame:
    """Return node, component and links for every text that is linked to a different text.

    All texts in the same core are treated as linked to each other.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _summarise_links(
            tile, *tile_links(tile, config.ngram, config.threshold)[:2]
        )

    cores_df = find_cores(candidates_df, config.ngram, core_closeness)
    core_sizes_df = cores_df.groupBy("core").agg(F.sum("copies").alias("rows"))
    implied_links_df = join_dimension(
        cores_df, core_sizes_df, ["core"], "inner"
    ).select("node", "core", F.col("rows") - F.col("copies"))
    verified_links_df = group_by_tile(candidates_df, cores_df).applyInArrow(
        verify_tile, "node long, root long, links long"
    )
    linked_df = checkpoint(
        verified_links_df.union(implied_links_df)
        .groupBy("node")
        .agg(
            F.min("root").alias("component"),
            F.sum("links").alias("links"),
            F.collect_set("root").alias("roots"),
        )
    )
    # Only components that span multiple tiles still need to be merged.
    cross_tile_edges_df = linked_df.select(
        F.col("component").alias("a"), F.explode("roots").alias("b")
    )
    return relabel(
        linked_df.drop("roots"), "component", connected_components(cross_tile_edges_df)
    )


def _assign_row_classes(
    docs: DataFrame, config: SimilarityConfig, core_closeness: float
) -> DataFrame:
    """Return each row's key, the lowest key in its similarity class (`first`) and n_links."""
    sketches_df = _sketch_documents(docs, config)
    texts_df = _deduplicate_texts(sketches_df)
    linked_df = checkpoint(
        texts_df.join(
            _cluster_linked_texts(
                find_candidates(texts_df, docs), config, core_closeness
            ),
            "node",
            "left",
        )
        .select(
            "digest",
            "key",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .where(F.col("n_links") > 0)
    )
    min_keys_df = linked_df.groupBy("component").agg(_min_key().alias("first"))
    classes_df = join_dimension(linked_df, min_keys_df, ["component"], "inner").select(
        "digest", "first", "n_links"
    )
    return join_dimension(
        sketches_df.select("key", "digest"), classes_df, ["digest"]
    ).select(
        "key",
        F.coalesce("first", "key").alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
