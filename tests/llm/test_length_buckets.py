"""Tests that bucket boundaries minimise padding and that batches fit the token budget without losing tokens."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df, session_settings, values
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    get_preserved_columns,
    add_colliding_columns,
)
from tests.llm.test_tokens import reference_encode
from tidebook.llm.length_buckets import (
    END_OF_TEXT,
    BatchingConfig,
    assign_batches,
    find_optimal_boundaries,
    pack_documents,
)
from tidebook.llm.words import CHUNK_BYTES

SMALL_BATCH_CONFIG = BatchingConfig(max_length=100, buckets=4, token_budget=500)


@given(
    st.dictionaries(
        st.integers(1, 4096), st.integers(1, 10**11), min_size=1, max_size=9
    ),
    st.integers(1, 10),
)
def test_boundaries_minimise_padding(histogram, num_buckets):
    def count_padded_tokens(boundaries) -> int:
        return sum(
            count * min(b for b in boundaries if b >= length)
            for length, count in histogram.items()
        )

    *shorter, longest = sorted(histogram)
    min_tokens = min(
        count_padded_tokens([*subset, longest])
        for subset in combinations(shorter, min(num_buckets - 1, len(shorter)))
    )
    actual = find_optimal_boundaries(histogram, num_buckets)
    assert (
        len(actual) <= num_buckets
        and actual == sorted(set(actual))
        and count_padded_tokens(actual) == min_tokens
    )


def test_batches_are_full_consecutive_and_independent_of_partition_count(spark):
    rng = random.Random(4)
    lengths = [rng.choice([None, 0, 50, 50, rng.randint(1, 100)]) for _ in range(600)]
    sequences = add_colliding_columns(
        make_df(
            spark, "doc_id bigint, n_tokens int", [*enumerate(lengths), (0, lengths[0])]
        )
    )
    batched_df = assign_batches(sequences, SMALL_BATCH_CONFIG)
    assert get_preserved_columns(batched_df) == set(COLLIDING_COLUMNS) - {"bucket"}
    columns = ("batch_id", "slot", "padded_length", "n_tokens", "doc_id")
    rows = values(batched_df, *columns)
    boundaries = find_optimal_boundaries(
        Counter(row[3] or 1 for row in rows), SMALL_BATCH_CONFIG.buckets
    )
    assert len(rows) == 601 and all(
        row[2] == min(b for b in boundaries if b >= (row[3] or 1)) for row in rows
    )
    expected, batch_offset = [], 0
    for length, count in sorted(Counter(row[2] for row in rows).items()):
        positions = [
            divmod(rank, SMALL_BATCH_CONFIG.token_budget // length)
            for rank in range(count)
        ]
        expected += [(batch_offset + batch, slot, length) for batch, slot in positions]
        batch_offset = expected[-1][0] + 1
    assert [row[:3] for row in rows] == expected
    with session_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert values(assign_batches(sequences, SMALL_BATCH_CONFIG), *columns) == rows


@pytest.mark.parametrize(
    "doc_id", ["id", "least(id, 12000)"], ids=["distinct", "repeated"]
)
def test_skewed_bucket_is_ranked_across_many_tasks(spark, doc_id):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        batched_df = assign_batches(
            spark.range(32_000).selectExpr(f"{doc_id} AS doc_id", "7 AS n_tokens"),
            SMALL_BATCH_CONFIG,
        )
        assert values(batched_df, "batch_id", "slot") == [
            divmod(rank, SMALL_BATCH_CONFIG.token_budget // 7) for rank in range(32_000)
        ]
        assert (
            max(
                count
                for _, count in batched_df.groupBy(F.spark_partition_id())
                .agg(F.count("slot"))
                .collect()
            )
            < 6000
        )


def test_rejects_overlong_sequences_and_insufficient_token_budget(spark):
    with pytest.raises(ValueError, match="cut it first"):
        assign_batches(
            make_df(spark, "doc_id bigint, n_tokens int", [(1, 101)]),
            SMALL_BATCH_CONFIG,
        )
    with pytest.raises(ValueError, match="token budget"):
        BatchingConfig(max_length=100, token_budget=99)


def test_packing_preserves_all_tokens_of_edge_case_rows(spark):
    packed_df = pack_documents(add_colliding_columns(documents(spark, EDGE_CASE_ROWS)))
    actual = Counter(
        (row.doc_id, row.piece, row.n_tokens, row.token_ids)
        for row in packed_df.collect()
    )
    expected = Counter()
    for doc_id, text, _ in EDGE_CASE_ROWS:
        token_ids = np.array(reference_encode(text, END_OF_TEXT), "<u2")
        pieces = np.split(token_ids, range(4096, len(token_ids), 4096))
        expected.update(
            (doc_id, index, len(piece), piece.tobytes())
            for index, piece in enumerate(pieces)
        )
    assert actual == expected


def test_tokeniser_input_batch_size_is_bounded(spark):
    def reject_oversized_batches(batches, _):
        for batch in batches:
            if batch.nbytes > 2 * CHUNK_BYTES:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    docs = spark.range(120, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(' information', 8000) AS text"
    )
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with mock.patch("tidebook.llm.length_buckets.in_chunks", reject_oversized_batches):
        assert values(pack_documents(docs).agg(F.sum("n_tokens"))) == [120 * 8001]
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
