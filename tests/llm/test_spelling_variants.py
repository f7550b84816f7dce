"""Tests that spelling variant groups match brute force for any vocabulary partitioning. All test data is synthetic."""

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import make_df, values
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_docs_df,
    sort_rows,
    add_colliding_columns,
)
from tidebook.llm.acceptors import build_minimal_acceptor, find_one_edit_pairs
from tidebook.llm.spelling_variants import (
    SpellingConfig,
    group_spellings,
    extract_word_occurrences,
)

word_list_strategy = st.sets(st.text("abé", max_size=5), min_size=1, max_size=40).map(
    sorted
)


def uses(spark, word_counts: dict[str | None, int]):
    return make_df(
        spark,
        "word string",
        [(word,) for word, count in word_counts.items() for _ in range(count)],
    )


@given(word_list_strategy)
def test_minimal_acceptor_has_one_state_per_suffix_set(words):
    prefixes = {word[:end] for word in words for end in range(len(word) + 1)}
    suffix_sets = {
        frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
        for prefix in prefixes
    }
    assert len(build_minimal_acceptor(words).arcs) == len(suffix_sets)


@given(word_list_strategy)
def test_finds_each_one_edit_pair_exactly_once(words):
    actual = [
        (words[left], words[right])
        for left, right in find_one_edit_pairs(build_minimal_acceptor(words))
    ]
    expected = [
        pair
        for pair in combinations(sorted(words, key=len), 2)
        if brute_force.are_spelling_variants(*pair)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("partition_words", [6, 50_000])
def test_groups_match_brute_force_with_and_without_partition_splitting(
    spark, no_broadcast, partition_words
):
    rng = random.Random(partition_words)
    stems = ["".join(rng.choices("abÉ", k=rng.randint(1, 5))) for _ in range(250)]
    words = [
        *stems,
        *(f"samebeginning{stem}" for stem in stems),
        *(f"{stem}sameending" for stem in stems[:80]),
    ]
    word_counts = {word: int(rng.paretovariate(0.9)) % 200 + 1 for word in words}
    grouped_df = group_spellings(
        uses(spark, word_counts),
        SpellingConfig(min_length=1, partition_words=partition_words),
    )
    occurrences = [word for word, count in word_counts.items() for _ in range(count)]
    assert sort_rows(grouped_df.collect()) == sort_rows(
        brute_force.group_spelling_variants(occurrences, min_length=1)
    )


def test_canonical_forms_require_double_frequency_break_ties_by_code_point_and_resolve_to_root(
    spark,
):
    word_counts = {
        "house": 48,
        "houze": 24,
        "hooze": 12,
        "booze": 6,
        "boozy": 3,
        "horse": 25,
        "hose": 99,
        "mouse": 2,
    }
    word_counts |= {"cafez": 6, "cafeé": 6, "cafes": 3, None: 9, "": 9}
    assert values(
        group_spellings(
            add_colliding_columns(uses(spark, word_counts)).selectExpr("*", "0 AS n")
        )
    ) == [
        ("booze", "hooze", "house", 6, 2, 12),
        ("boozy", "booze", "house", 3, 1, 6),
        ("cafes", "cafez", "cafez", 3, 2, 6),
        ("cafez", None, "cafez", 6, 2, None),
        ("cafeé", None, "cafeé", 6, 2, None),
        ("hooze", "houze", "house", 12, 2, 24),
        ("horse", None, "horse", 25, 1, None),
        ("house", None, "house", 48, 2, None),
        ("houze", "house", "house", 24, 2, 48),
    ]


def test_word_extraction_handles_edge_case_rows_and_lowercases_ascii_only(spark):
    rows = [*EDGE_CASE_ROWS, (8, "ÉCOLE d'Été×3 naïve_x Ωmega", None)]
    expected = [
        (doc_id, word)
        for doc_id, text, _ in rows
        for word in brute_force.extract_words(text)
    ]
    assert (8, "École") in expected
    assert sort_rows(
        extract_word_occurrences(
            add_colliding_columns(documents(spark, rows))
        ).collect()
    ) == sort_rows(expected)


def test_very_long_words_are_compared_without_truncation(spark):
    docs_df = make_docs_df(spark, [*["z" * 100_000] * 6, *["z" * 99_999] * 3, None, ""])
    grouped_df = group_spellings(extract_word_occurrences(docs_df)).selectExpr(
        "length(word)", "length(root)", "n_near"
    )
    assert values(grouped_df) == [(99_999, 100_000, 1), (100_000, 100_000, 1)]


def test_empty_input_returns_no_rows(spark):
    assert (
        group_spellings(extract_word_occurrences(documents(spark, []))).collect() == []
    )


def test_config_rejects_dominance_of_one():
    with pytest.raises(ValueError, match="commoner"):
        SpellingConfig(dominance=1)
