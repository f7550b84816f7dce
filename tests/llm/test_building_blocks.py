"""Test the shared operator helpers against plain Python reference implementations."""

import operator
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df, values
from tests.llm import brute_force
from tidebook.llm.arrays import prefix_scan
from tidebook.llm.components import connected_components
from tidebook.llm.logistic import fit_logistic, sigmoid
from tidebook.llm.spans import mask_spans
from tidebook.llm.words import slice_by_text_bytes, hash_shingles, tokenize


@given(st.lists(st.text("aB1 _-é👍\n", max_size=30), min_size=1, max_size=6))
def test_words_and_shingles_do_not_cross_document_boundaries(texts):
    words = tokenize(pa.array(["ignored", *texts])[1:])
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    expected = list(map(brute_force.ascii_words, texts))
    assert [
        tuple(flat_words[start:stop])
        for start, stop in zip(words.bounds, words.bounds[1:])
    ] == expected

    ngrams = [
        doc_words[start : start + 3]
        for doc_words in expected
        for start in range(max(len(doc_words) - 2, bool(doc_words)))
    ]
    hashes = hash_shingles(words, 3)[0].tolist()
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_slices_cover_all_rows_and_split_after_oversized_text():
    assert list(
        slice_by_text_bytes(pa.array(["aa", "", "a" * 50, "a", "a"]), limit=10)
    ) == [slice(0, 3), slice(3, 5)]


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    arrays = [list(range(1, size + 1)) for size in range(19)]
    actual = (
        make_df(spark, "items array<int>", zip(arrays))
        .select(prefix_scan(F.col("items"), operator.add))
        .collect()
    )
    assert [row[0] for row in actual] == [list(accumulate(items)) for items in arrays]


def test_mask_spans_merges_overlaps_and_uses_code_point_offsets(spark):
    rows = [
        ("\N{BYTE ORDER MARK}👍abcdéfgh", [(3, 4), (2, 6), (5, 7), (9, 10)]),
        ("plain", []),
        (None, []),
    ]
    spans_df = make_df(
        spark, "text string, spans array<struct<start: int, end: int>>", rows
    )
    masked = spans_df.select(mask_spans(F.col("text"), F.col("spans"), "#")).collect()
    assert [row[0] for row in masked] == ["\N{BYTE ORDER MARK}👍#fg#", "plain", None]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(60)] + [
        (1000, node) for node in range(1001, 1100)
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(300, 400)) for _ in range(90)]
    actual: dict[int, set[int]] = {}
    for node, component in connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    ).collect():
        actual.setdefault(component, set()).add(node)
    expected = brute_force.find_connected_components(edges)
    assert all(expected[component] == members for component, members in actual.items())
    assert set().union(*actual.values()) == set(expected)


def test_logistic_regression_recovers_weights_from_soft_targets(spark):
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    rng = random.Random(2)
    features = [rng.sample(range(3), rng.randint(0, 3)) for _ in range(200)]
    model = fit_logistic(
        features, [sigmoid(weights[row].sum() - 1) for row in features], 4, penalty=1e-6
    )
    assert np.allclose([*model.weights, model.bias], [*weights, -1], atol=0.01)
    scored_df = make_df(spark, "features array<int>", [([0, 1],)]).select(
        model.probability(F.col("features"))
    )
    assert np.allclose(values(scored_df), 0.5, atol=0.01)
