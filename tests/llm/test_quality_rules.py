"""Tests that boilerplate lines are removed per host and that text statistics match brute force."""

import random

import pytest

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
from tidebook.llm.quality_rules import (
    STATISTIC_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
    filter_by_quality,
)

FOOTER = prose("footer", 20)


def test_statistics_match_brute_force(spark):
    rng = random.Random(7)
    parts = [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "\n",
        "#|",
        "é👍",
        "\t",
        "\r",
        "\x0b",
        "\N{NO-BREAK SPACE}",
    ]
    texts = [
        "".join(rng.choices(parts[: rng.randint(3, 12)], k=rng.randrange(90)))
        for _ in range(300)
    ]
    actual = values(
        apply_quality_rules(make_docs_df(spark, texts)), "doc_id", *STATISTIC_COLUMNS
    )
    assert [row[1:] for row in actual] == list(map(brute_force.text_statistics, texts))


def test_min_word_count_and_max_repetition_thresholds_are_inclusive(spark):
    repeated = f"{prose('phrase', 9)} x {prose('phrase', 9)}"
    texts = [
        prose(0, 19),
        prose(1, 20),
        f"{repeated} {prose(2, 40)}",
        f"{repeated} {prose(3, 41)}",
    ]
    assert values(
        apply_quality_rules(make_docs_df(spark, texts)).where("kept"), "doc_id"
    ) == [1, 3]


def test_removes_lines_shared_by_too_many_distinct_documents_per_host(
    spark, no_broadcast
):
    rows = [(n, f" PAGE  {n}\t\r\n{prose(n, 30)}\n\npage 77", "busy") for n in range(6)]
    rows += [(n, f"Page 1\n{prose(n, 30)}", "quiet") for n in range(10, 15)]
    rows += [(n, f"Page 1\n{prose('copy', 30)}", "mirror") for n in range(20, 40)]
    rows += [(n, f"Page 1\n{prose(n, 30)}", None) for n in range(40, 46)]
    cleaned = dict(values(filter_by_quality(documents(spark, rows)), "doc_id", "text"))
    changed = {
        doc_id: cleaned[doc_id] for doc_id, text, _ in rows if cleaned[doc_id] != text
    }
    assert changed == {
        **{n: f"{prose(n, 30)}\n" for n in range(6)},
        **{n: prose(n, 30) for n in range(40, 46)},
    }


def test_line_frequency_threshold_is_independent_of_host_size(spark):
    notice = prose("notice", 60)
    texts = [
        f"{prose(n, 25)}\n{notice * (n < 6)}\n{'menu' * (10 <= n < 15)}"
        for n in range(1000)
    ]
    docs = make_docs_df(spark, texts)
    stripped_df = apply_quality_rules(docs).where("n_removed_lines > 0")
    assert values(stripped_df, "doc_id", "n_removed_words", "kept") == [
        (n, 60, False) for n in range(6)
    ]
    assert (
        apply_quality_rules(docs, limits=QualityThresholds(line_documents=4))
        .where("n_removed_lines = 1")
        .count()
        == 11
    )


@pytest.mark.parametrize("spare_originals", [False, True])
def test_kept_flags_and_cleaned_texts_match_brute_force(spark, spare_originals):
    rng = random.Random(8)
    line_templates = [f"{prose(n, rng.randint(1, 25))} {{}}" for n in range(25)]

    def make_line() -> str:
        boilerplate = rng.choice([str, str.upper, " {}\t".format])(
            rng.choice(line_templates).format(rng.randrange(99))
        )
        return rng.choice([boilerplate, boilerplate, prose(rng.random(), 15), " "])

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 7))) for _ in range(90)
    ]
    rows = [
        (n, rng.choice(texts), rng.choice(["a", "a", "a", None])) for n in range(130)
    ]
    result_df = apply_quality_rules(
        documents(spark, rows),
        limits=QualityThresholds(spare_originals=spare_originals),
    )
    assert values(
        result_df, "doc_id", "kept", "clean_text"
    ) == brute_force.deduplicate_lines(rows, 5, spare_originals)


def test_removes_template_regardless_of_its_share_of_the_page(spark):
    template = "\n".join(prose(f"template {n}", 15) for n in range(12))
    rows = [
        (n, f"{template}\n{prose((n, body_size), body_size)}", str(body_size))
        for body_size in (60, 32, 9)
        for n in range(40)
    ]
    assert (
        values(apply_quality_rules(documents(spark, rows)), "n_removed_lines", "kept")
        == [(12, False)] * 120
    )


def test_spare_originals_keeps_original_of_near_duplicates_but_removes_footer(
    spark, no_broadcast
):
    article = "\n".join(prose(f"paragraph {n}", 20) for n in range(6))
    bodies = [
        *(prose(n, 120) for n in range(5)),
        *(replace_words(article, [n], "") for n in range(0, 115, 3)),
    ]
    docs = make_docs_df(spark, [f"{body}\n{FOOTER}" for body in bodies])
    cleaned_df = filter_by_quality(docs, limits=QualityThresholds(spare_originals=True))
    assert values(cleaned_df, "doc_id", "text") == list(enumerate(bodies[:6]))


def test_removes_all_lines_of_long_menu(spark):
    menu = "\n".join(prose(f"entry {n}", 2) for n in range(40))
    result_df = apply_quality_rules(
        make_docs_df(spark, [f"{menu}\n{prose(n, 30)}" for n in range(6)])
    )
    assert values(result_df, "n_removed_lines") == [40] * 6


def test_document_is_depleted_if_over_half_is_removed_or_under_twenty_words_remain(
    spark,
):
    word_and_footer_counts = [(19, 1), (20, 1), (39, 2), (40, 2), (50, 1), (60, 1)]
    texts = [
        "\n".join([prose(n_words, n_words), *[FOOTER] * n_footers])
        for n_words, n_footers in word_and_footer_counts
    ]
    rejected_df = apply_quality_rules(make_docs_df(spark, texts)).where("depleted")
    assert values(
        rejected_df, "doc_id", "n_removed_lines", "n_removed_words", "kept"
    ) == [(0, 1, 20, False), (2, 2, 40, False)]


def test_edge_case_rows_are_evaluated_individually(spark):
    rows = [
        (doc_id, text and f"{text}\nshared menu", "one")
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    docs = add_colliding_columns(documents(spark, rows))
    result_df = apply_quality_rules(docs)
    assert get_preserved_columns(result_df) == set(COLLIDING_COLUMNS) - {
        "kept",
        "n_words",
    }
    expected = [
        (doc_id, 2 * bool(text), *brute_force.text_statistics(text))
        for doc_id, text, _ in rows
    ]
    assert sort_rows(
        result_df.select("doc_id", "n_removed_words", *STATISTIC_COLUMNS).collect()
    ) == sort_rows(expected)
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns and get_preserved_columns(
        filtered_df
    ) == set(COLLIDING_COLUMNS)
    valid_rows = [
        row[:2] for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 20
    ]
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        valid_rows
    )
