"""Tests that the MinHash similarity join finds exactly the same pairs as a brute-force all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F

from tests.building import values
from tests.llm import brute_force
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    get_preserved_columns,
    make_docs_df,
    sort_rows,
    prose,
    replace_words,
    add_colliding_columns,
)
from tidebook.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    assign_similarity_classes,
)
from tidebook.llm.minhash import Banding, choose_banding, sketch


def make_near_duplicate_texts() -> list[str]:
    """Return duplicates, near-duplicates on both sides of the threshold, sliding windows and texts sharing a passage."""
    rng, texts = random.Random(3), []
    for cluster in range(6):
        base = prose(cluster, 200)
        texts += [
            replace_words(base, rng.sample(range(200), rng.randint(0, 6)), n)
            for n in range(4 * cluster)
        ]
    chain_words = prose("chain", 400).split(" ")
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 200, 8)]
    texts += [f"{prose('passage', 60)} {prose(('own', n), 12)}" for n in range(15)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9999), (0.5, 0.9), (1.0, 0.99)])
def test_banding_uses_longest_and_fewest_bands_that_meet_recall(threshold, recall):
    bands, rows = banding = choose_banding(threshold, recall, 192)
    assert bands * rows <= 192 and banding.recall(threshold) >= recall
    assert Banding(bands - 1, rows).recall(threshold) < recall
    assert Banding(192 // (rows + 1), rows + 1).recall(threshold) < recall


def test_rejects_recall_unreachable_within_hash_budget():
    with pytest.raises(ValueError, match="cannot give"):
        choose_banding(0.1, 0.9999, 8)


def test_band_collision_rate_matches_expected_probability(spark):
    texts = [
        text
        for pair in range(300)
        for text in (prose(pair, 104), " ".join(prose(pair, 104).split(" ")[:84]))
    ]
    bands_df = make_docs_df(spark, texts).select(
        "doc_id", sketch(F.col("text"), 5, Banding(30, 6)).bands
    )
    bands = [set(row[1]) for row in sorted(bands_df.collect())]
    collisions = sum(len(left & right) for left, right in zip(bands[::2], bands[1::2]))
    assert collisions / (300 * 30) == pytest.approx(0.8**6, abs=0.02)


def test_classes_and_link_counts_match_brute_force_across_many_tiles(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr("tidebook.llm.candidate_tiles.BLOCK_TEXTS", 4)
    rows = list(enumerate(make_near_duplicate_texts()))
    assert values(
        assign_similarity_classes(documents(spark, rows))
    ) == brute_force.cluster_by_similarity(rows)


def test_pairs_have_exact_similarity_and_threshold_is_inclusive(spark):
    words = prose("boundary", 104).split(" ")
    texts = [
        *dict.fromkeys(make_near_duplicate_texts()),
        *(" ".join(words[:size]) for size in (104, 84, 83)),
    ]
    pairs, members = similar_pairs(make_docs_df(spark, [*texts, texts[0]]))
    expected = brute_force.find_similar_pairs(texts)
    assert values(pairs) == sorted(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )
    assert (
        expected[len(texts) - 3, len(texts) - 2] == 0.8
        and (len(texts) - 3, len(texts) - 1) not in expected
    )
    assert values(members.where("doc_id <> representative_id")) == [(len(texts), 0)]


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, prose("no id", 30).upper() + "!", "c"),
        (9, replace_words(prose("long", 60_000), [5], 0), "c"),
    ]
    docs = add_colliding_columns(documents(spark, rows))
    expected = brute_force.cluster_by_similarity([row[:2] for row in rows])
    assert sort_rows(assign_similarity_classes(docs).collect()) == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and get_preserved_columns(
        deduped_df
    ) == set(COLLIDING_COLUMNS)
    assert values(deduped_df, "doc_id") == [-(2**63), 1, 3, 4, 5, 5, 6, 7, 8, 2**63 - 1]


def test_drop_near_duplicates_keeps_first_document_per_class(spark, monkeypatch):
    monkeypatch.setattr("tidebook.llm.candidate_tiles.BLOCK_TEXTS", 4)
    rows = list(enumerate(make_near_duplicate_texts()))
    expected_ids = sorted(
        {class_id for _, class_id, _ in brute_force.cluster_by_similarity(rows)}
    )
    assert (
        values(drop_near_duplicates(documents(spark, rows)), "doc_id") == expected_ids
    )


def test_dense_cluster_has_exact_link_counts_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(*args):
        raise AssertionError("a tile was verified")

    monkeypatch.setattr("tidebook.llm.jaccard_join.tile_links", fail_if_called)
    texts = [
        replace_words(prose("base", 300), [doc_id % 300], doc_id)
        for doc_id in range(1200)
    ]
    assert values(assign_similarity_classes(make_docs_df(spark, texts))) == [
        (doc_id, 0, 1199) for doc_id in range(1200)
    ]
