"""Test that winnowing finds every benchmark n-gram match with no false positives."""

import random

import pytest

from tests.building import make_df, values
from tests.llm import brute_force
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    get_preserved_columns,
    make_docs_df,
    sort_rows,
    prose,
    add_colliding_columns,
)
from tidebook.llm.decontamination import (
    OverlapConfig,
    measure_contamination,
    drop_contaminated,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    "overlap, filter_bits",
    [(OverlapConfig(), 2**28), (OverlapConfig(window=8, gram=3), 64)],
)
def test_hits_match_brute_force_on_small_vocabulary(
    spark, no_broadcast, monkeypatch, overlap, filter_bits
):
    monkeypatch.setattr("tidebook.llm.decontamination.MAX_FILTER_BITS", filter_bits)
    rng = random.Random(5)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "b1"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_text(size))
        for item_id, size in enumerate([*range(5, 40), 300])
    ] + [(99, "a " * 30)]
    texts = [generate_text(rng.randrange(150)) for _ in range(150)] + ["a " * 500]
    actual = values(
        measure_contamination(
            make_docs_df(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items), overlap
        ).drop("spans")
    )
    expected = brute_force.compute_contamination(texts, items, overlap.window)
    assert [row[1:] for row in actual] == expected
    assert 20 < sum(n_hit > 0 for _, n_hit, _ in expected) < 150


def test_flags_ten_word_overlap_but_not_nine_and_reports_spans(spark):
    item_words = prose("item", 40).split(" ")
    passage = " ".join(item_words[7:17]).upper()
    texts = [
        f"👍 é, {passage}. End",
        f"start {' '.join(item_words[7:16])} end",
        "only one Word here",
    ]
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(10, " ".join(item_words)), (9, " ".join(item_words[:20])), (3, "word")],
    )
    assert values(measure_contamination(make_docs_df(spark, texts), benchmark)) == [
        (0, 13, 10, ["10", "9"], [(5, 5 + len(passage))]),
        (1, 11, 0, [], []),
        (2, 4, 1, ["3"], [(9, 13)]),
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(prose("long", 60_000).split(" ")[-12:])
    items = [
        (1, None),
        (2, ""),
        (None, prose("no id", 30)),
        *[(4, prose("repeated", 15))] * 2,
        (4, suffix),
    ]
    items.append((5, prose("second", 25)))
    docs = add_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    benchmark = add_colliding_columns(make_df(spark, BENCHMARK_SCHEMA, items))
    expected = brute_force.compute_contamination(
        [row[1] for row in EDGE_CASE_ROWS], items
    )
    actual = measure_contamination(docs, benchmark).drop("spans").collect()
    assert sort_rows(actual) == sort_rows(
        (row[0], *result) for row, result in zip(EDGE_CASE_ROWS, expected)
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and get_preserved_columns(clean_df) == set(
        COLLIDING_COLUMNS
    )
    expected_clean = [
        row for row, (_, n_hit, _) in zip(EDGE_CASE_ROWS, expected) if not n_hit
    ]
    assert sort_rows(
        clean_df.select("doc_id", "text", "source").collect()
    ) == sort_rows(expected_clean)


def test_empty_benchmark_produces_no_hits(spark):
    assert values(
        measure_contamination(
            make_docs_df(spark, ["a b"]), make_df(spark, BENCHMARK_SCHEMA, [])
        )
    ) == [(0, 2, 0, [], [])]
