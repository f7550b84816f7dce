"""Tests for non-broadcast joins: the Bloom filter has no false negatives, and hot keys do not overload one task."""

import pytest
from pyspark.sql import functions as F

from tests.building import get_physical_plan, session_settings, values
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    get_preserved_columns,
    sort_rows,
    add_colliding_columns,
)
from tidebook.llm import key_filter
from tidebook.llm.corpus import (
    enrich_with_lookup,
    select_one_row_per_key,
    row_key,
    exclude_keys,
)


@pytest.mark.parametrize(
    "keys, max_pages, false_matches",
    [
        (0, 100, range(1)),
        (5_000, 100, range(20)),
        (10_000, 1, range(5_000, 8_000)),
        (20_000, 1, [20_000]),
    ],
)
def test_bloom_filter_flags_all_keys_and_false_positives_grow_with_load(
    spark, monkeypatch, keys, max_pages, false_matches
):
    monkeypatch.setattr(key_filter, "MAX_PAGES", max_pages)
    flagged_df = key_filter.flag_possible_matches(
        spark.range(40_000), spark.range(keys), "id", "possible"
    )
    row_count, true_positives, false_positives = flagged_df.selectExpr(
        "count(possible)",
        f"count_if(possible AND id < {keys})",
        f"count_if(possible AND id >= {keys})",
    ).first()
    assert (row_count, true_positives) == (
        40_000,
        keys,
    ) and false_positives in false_matches


@pytest.mark.parametrize("max_pages", [0, 1])
def test_excludes_and_selects_edge_case_rows_by_key_without_broadcast(
    spark, no_broadcast, monkeypatch, max_pages
):
    monkeypatch.setattr(key_filter, "MAX_PAGES", max_pages)
    matched_rows = list(dict.fromkeys(EDGE_CASE_ROWS[::2]))
    docs = add_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    keys = documents(spark, matched_rows).select(row_key().alias("key"))
    unmatched_rows = [row for row in EDGE_CASE_ROWS if row not in matched_rows]
    for result_df, expected in (
        (exclude_keys(docs, keys), unmatched_rows),
        (select_one_row_per_key(docs, keys), matched_rows),
    ):
        assert sort_rows(
            result_df.select("doc_id", "text", "source").collect()
        ) == sort_rows(expected)
        assert result_df.columns == docs.columns and get_preserved_columns(
            result_df
        ) == set(COLLIDING_COLUMNS)


def test_rows_ruled_out_by_bloom_filter_are_not_shuffled(spark, no_broadcast):
    docs = spark.range(3_000, numPartitions=3).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    filtered_df = exclude_keys(
        docs, docs.where("doc_id % 100 = 0").select(row_key().alias("key"))
    )
    assert (
        sorted(
            size
            for _, size in filtered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        == [990] * 3
    )


@pytest.fixture
def mostly_one_row(spark, no_broadcast):
    """Yield 6,000 rows, 5,400 of them identical, with AQE disabled so Spark does not handle the skew itself."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield spark.range(6_000, numPartitions=24).selectExpr(
            "IF(id % 10 = 0, id, NULL) AS doc_id", "'same' AS text"
        )


def test_duplicate_rows_are_dropped_before_text_is_shuffled(mostly_one_row):
    result_df = select_one_row_per_key(
        mostly_one_row,
        mostly_one_row.where("doc_id IS NULL").select(row_key().alias("key")),
    )
    plan = get_physical_plan(result_df)
    assert values(result_df) == [(None, "same")]
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("row_number(), 1, Partial")
    )


def test_lookup_join_spreads_hot_key_across_tasks(spark, mostly_one_row):
    lookup_df = spark.range(0, 20, 10).selectExpr("id AS key", "id + 1 AS mark")
    join_key = F.expr("coalesce(doc_id, 10)")
    enriched_df = enrich_with_lookup(
        add_colliding_columns(mostly_one_row),
        join_key,
        lookup_df,
        lambda match: {"mark": match.mark},
    )
    assert values(enriched_df.groupBy("mark").count()) == [
        (None, 598),
        (1, 1),
        (11, 5_401),
    ]
    assert (
        max(values(enriched_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 3_500
    )
    assert get_preserved_columns(enriched_df) == set(COLLIDING_COLUMNS)
