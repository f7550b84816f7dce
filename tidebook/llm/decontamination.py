"""Detect benchmark text in training documents: fingerprint both by winnowing, join on fingerprint and extend matches.

A *window* is `window` consecutive words of a benchmark item, or the whole item if it is shorter. Every occurrence of
every window is found, and fingerprint collisions cause no false positives. Words are runs of ASCII letters
(case-insensitive), digits and non-ASCII characters.

Null and empty texts have no words, in both documents and benchmark. Items that share an `item_id` count as one; an item
with a null id still flags words but is not listed. With an empty benchmark, nothing is contaminated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.corpus import row_key, exclude_keys, sanitize_text, join_texts
from tidebook.llm.winnowing import extend, build_item_fingerprints, winnow
from tidebook.llm.words import in_chunks, to_list_array, tokenize, to_utf8_buffer
from tidebook.operators.joins import join_dimension
from tidebook.sources.scratch import checkpoint_as_parquet

# A bitmap of benchmark fingerprints filters out nearly all non-matching ones before the join. It is capped at 32 MB;
# for larger benchmarks, more false positives reach the join but the result is unchanged.
FILTER_BITS_PER_FINGERPRINT = 1024
MAX_FILTER_BITS = 2**28

_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap detection settings.

    A match is a shared run of `window` words. Each fingerprint covers `gram` words; smaller values give sparser
    fingerprints but more collisions.
    """

    window: int = 10
    gram: int = 6


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return contamination metrics for every row of `docs`, including duplicates and rows with null ids.

    The output columns are doc_id, n_words, n_hit (words covered by a matched window), item_ids (sorted strings) and
    spans (matched passages, as code point offsets). `benchmark` must have item_id and text. Other columns are ignored,
    and empty input gives an empty result.
    """
    word_counts, hits = _scan_for_contamination(docs, benchmark, config)
    return word_counts.join(hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark window, preserving all columns."""
    # Null out the ids: thousands of items can share a template, and their ids would be shuffled with every match.
    benchmark_without_ids = benchmark.select(F.lit(None).alias("item_id"), "text")
    return exclude_keys(
        docs, _scan_for_contamination(docs, benchmark_without_ids, config)[1]
    )


def _scan_for_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the key and word count of every row, and the match details for each contaminated key."""
    anchors = checkpoint_as_parquet(_build_anchors(benchmark, config), "anchors")
    fingerprinted = checkpoint_as_parquet(
        _fingerprint_documents(docs, anchors, config), "fingerprints"
    )
    fingerprints = fingerprinted.select(
        "key", F.explode("fingerprints").alias("fingerprint")
    )
    matches = join_dimension(fingerprints, anchors, ["fingerprint"], "inner")
    candidates = matches.groupBy("key").agg(
        F.collect_set(F.struct(*anchors.columns)).alias("anchors")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _extend_anchor_matches(chunk, config.gram) for chunk in in_chunks(batches)
        )

    schema = f"key {fingerprinted.schema['key'].dataType.simpleString()}, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
    hits = join_texts(checkpoint_as_parquet(candidates, "suspects"), docs).mapInArrow(
        verify_candidates, schema
    )
    return fingerprinted.select("key", "n_words"), hits.where(F.col("n_hit") > 0)


def _build_anchors(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Fingerprint the benchmark into anchor rows of (fingerprint, window, lead, context, item_ids).

    Items built from the same template share their anchors.
    """

    def winnow_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            for item_indices, columns in build_item_fingerprints(
                tokenize(chunk["text"]), config.window, config.gram
            ):
                yield pa.record_batch(
                    {"item_id": chunk["item_id"].take(item_indices), **columns}
                )

    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    )
    fingerprints = items.mapInArrow(
        winnow_items,
        "item_id string, fingerprint long, window int, lead int, context array<long>",
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return fingerprints.groupBy("fingerprint", "window", "lead", "context").agg(
        item_ids
    )


def _fingerprint_documents(
    docs: DataFrame, anchors: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each document's `key`, `n_words` and the `fingerprints` that pass the benchmark bitmap filter."""
    counts_by_window = dict(anchors.groupBy("window").count().collect())
    num_bits = min(
        FILTER_BITS_PER_FINGERPRINT * max(sum(counts_by_window.values()), 1),
        MAX_FILTER_BITS,
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(anchors, num_bits)
    )

    def winnow_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            words = tokenize(chunk["text"])
            word_hashes = words.hashes()
            candidates = [np.empty((0, 2), np.int64)]
            for window in counts_by_window:
                winnowed = winnow(
                    word_hashes, words.bounds[:-1], words.counts(), window, config.gram
                )
                bitmap_idx, bit_offset = np.divmod(winnowed.hashes % num_bits, 64)
                in_bitmap = bitmap.value[bitmap_idx] >> bit_offset & 1 == 1
                doc_indices = (
                    np.searchsorted(
                        words.bounds, winnowed.positions[in_bitmap], side="right"
                    )
                    - 1
                )
                candidates.append(
                    np.column_stack([doc_indices, winnowed.hashes[in_bitmap]])
                )
            doc_indices, hashes = np.unique(np.concatenate(candidates), axis=0).T
            fingerprints = to_list_array(
                hashes, np.bincount(doc_indices, minlength=len(chunk))
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "n_words": words.counts(),
                    "fingerprints": fingerprints,
                }
            )

    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, n_words long, fingerprints array<long>"
    return texts.mapInArrow(winnow_documents, schema)


def _build_fingerprint_bitmap(anchors: DataFrame, num_bits: int) -> np.ndarray:
    bit_positions = anchors.select(
        F.pmod("fingerprint", F.lit(num_bits)).cast("int").alias("place")
    )
    bitmap_words = (
        bit_positions.groupBy(F.expr("place div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, place % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return bitmap


def _extend_anchor_matches(candidates: pa.RecordBatch, gram: int) -> pa.RecordBatch:
    words = tokenize(candidates["text"])
    word_hashes = words.hashes()
    data, text_offsets = to_utf8_buffer(candidates["text"])
    code_point_offsets = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    n_hit, item_ids, spans = [], [], []
    for row, anchors in enumerate(candidates["anchors"]):
        doc_slice = slice(*words.bounds[row : row + 2])
        is_hit, matched_ids = _find_contaminated_words(
            word_hashes[doc_slice], anchors.as_py(), gram
        )
        starts, stops = (
            np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        byte_spans = np.column_stack(
            [
                words.byte_starts[doc_slice][starts],
                words.byte_ends[doc_slice][stops - 1],
            ]
        )
        n_hit.append(int(is_hit.sum()))
        item_ids.append(sorted(matched_ids))
        spans.append(
            list(
                map(
                    tuple,
                    (
                        code_point_offsets[byte_spans]
                        - code_point_offsets[text_offsets[row]]
                    ).tolist(),
                )
            )
        )
    return pa.record_batch(
        {
            "key": candidates["key"],
            "n_hit": n_hit,
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "spans": pa.array(
                spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            ),
        }
    )


def _find_contaminated_words(
    word_hashes: np.ndarray, anchors: list[dict], gram: int
) -> tuple[np.ndarray, set[str]]:
    """Return a mask of one document's words that lie in a full-window anchor match, and the matched item ids."""
    doc_range = np.array([0]), np.array([len(word_hashes)])
    by_window = {
        window: winnow(word_hashes, *doc_range, window, gram)
        for window in {anchor["window"] for anchor in anchors}
    }
    hashes, positions = (
        np.concatenate(parts)
        for parts in zip(*(winnowed[:2] for winnowed in by_window.values()))
    )
    order = np.argsort(hashes)
    hashes, positions = hashes[order], positions[order]
    coverage_deltas = np.zeros(len(word_hashes) + 1, np.int64)
    item_ids = set()
    for anchor in anchors:
        matches = slice(
            *(
                np.searchsorted(hashes, anchor["fingerprint"], side)
                for side in ("left", "right")
            )
        )
        starts, stops = extend(
            word_hashes.view(np.int64),
            positions[matches],
            np.array(anchor["context"]),
            anchor["lead"],
        )
        if (covers_window := stops - starts >= anchor["window"]).any():
            np.add.at(coverage_deltas, starts[covers_window], 1)
            np.add.at(coverage_deltas, stops[covers_window], -1)
            item_ids.update(anchor["item_ids"])
    return np.cumsum(coverage_deltas[:-1]) > 0, item_ids
