"""Test operators against brute-force results on random data with skewed keys, ties and nulls."""

import random

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, get_physical_plan, session_settings, values
from tidebook.operators.asof import colocated_values_as_of, values_as_of
from tidebook.operators.constraints import (
    ConstraintViolationError,
    repeated_keys,
    assert_no_violations,
)
from tidebook.operators.joins import join_dimension, salted_join
from tidebook.operators.latest import first_per_key, last_per_key
from tidebook.operators.ranking import top_n_per_group, with_rank
from tidebook.operators.shares import with_percent_of_total

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_deduplication_breaks_ties_on_remaining_columns(spark):
    df = make_df(
        spark,
        "key int, text string, day int",
        [(1, "b", 2), (1, None, 2), (1, "c", 1), (1, "a", 2), (None, "x", None)],
    )
    assert values(last_per_key(df, ["key"], ["day"])) == [
        (None, "x", None),
        (1, "b", 2),
    ]
    assert values(first_per_key(df, ["key"], [-F.col("day")])) == [
        (None, "x", None),
        (1, None, 2),
    ]


@pytest.mark.parametrize("look_up", [values_as_of, colocated_values_as_of])
def test_as_of_values_match_brute_force(spark, look_up):
    rng = random.Random(1)
    series = list(
        {(rng.randrange(8), rng.randrange(5, 25), rng.choice("ab")) for _ in range(80)}
    )
    series = [
        (*row, rng.choice([None, rng.randrange(100)]), rng.randrange(100))
        for row in series
    ]
    lookups = [
        (rng.choice([None, 0, 0, *range(10)]), rng.choice([None, *range(30)]))
        for _ in range(300)
    ]
    results = look_up(
        make_df(spark, "key int, day int", lookups),
        make_df(
            spark, "key int, day int, source string, value int, joined int", series
        ),
        "key",
        "day",
        least_ever=["joined"],
    ).collect()
    assert sorted((row.key, row.day) for row in results) == sorted(
        {pair for pair in lookups if None not in pair}
    )
    for row in results:
        history = sorted(record for record in series if record[0] == row.key)
        earlier = sorted(
            (record for record in history if record[1] <= row.day),
            key=lambda record: -record[1],
        )
        later = [record for record in history if record[1] >= row.day]
        for actual, candidates in (
            (row.before, earlier),
            (row.after, later),
            (row.first, history),
        ):
            assert actual == (candidates[0][2:4] if candidates else None)
        assert row.joined == min((record[4] for record in history), default=None)


@pytest.mark.parametrize("highest_first", [True, False])
def test_distributed_rank_matches_brute_force(spark, no_broadcast, highest_first):
    rng = random.Random(2)
    amounts = [
        None,
        "0",
        "0",
        "0",
        "-0.01",
        "0.01",
        "9" * 26,
        "9" * 25 + "8",
        "-" + "9" * 26,
    ]
    rows = [
        (
            row_id,
            rng.choice([None, "a", "b"]),
            rng.choice([*amounts, *(f"{rng.gauss(1000, 5):.1f}" for _ in range(9))]),
        )
        for row_id in range(1500)
    ]
    source_df = make_df(spark, "id int, team string, amount decimal(28,2)", rows)
    ranked = with_rank(
        source_df, ["team"], "amount", "place", "size", highest_first
    ).collect()
    assert sorted(row.id for row in ranked) == list(range(1500))
    team_amounts = {
        team: [
            row.amount for row in ranked if row.team == team and row.amount is not None
        ]
        for team in (None, "a", "b")
    }
    for row in ranked:
        if row.amount is None:
            assert row.place is None
        else:
            num_preceding = sum(
                other > row.amount if highest_first else other < row.amount
                for other in team_amounts[row.team]
            )
            assert (row.place, row.size) == (
                num_preceding + 1,
                len(team_amounts[row.team]),
            )


@pytest.mark.parametrize(
    "amount", ["IF(id % 3 = 0, 0, id)", "1e9 + id / 100", "IF(id % 3 = 0, NULL, id)"]
)
def test_rank_avoids_partition_skew_for_single_large_group(spark, no_broadcast, amount):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        df = spark.range(60_000).selectExpr(
            "id", "'all' AS team", f"CAST({amount} AS decimal(18,2)) AS amount"
        )
        ranked_df = with_rank(df, ["team"], "amount", "place")
        partition_stats = (
            ranked_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.min("place"))
            .collect()
        )
    assert sum(partition.rows for partition in partition_stats) == 60_000
    assert max(partition.rows for partition in partition_stats) < 6_000


def test_rank_avoids_partition_skew_when_one_large_group_is_all_ties(
    spark, no_broadcast
):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        df = spark.range(60_000).selectExpr(
            "id",
            "IF(id % 4 = 0, -1, id % 500) AS team",
            "IF(team < 0, 7, id) AS amount",
        )
        counts_df = (
            with_rank(df, ["team"], "amount", "place")
            .groupBy(F.spark_partition_id())
            .agg(F.count("place"))
        )
        assert max(count for _, count in counts_df.collect()) < 6_000


def test_top_n_per_group_keeps_ties_and_prunes_before_shuffle(spark):
    df = spark.range(12, numPartitions=3).selectExpr(
        "id % 2 AS team", "id div 4 AS points"
    )
    top_df = top_n_per_group(df, ["team"], [F.desc("points")], places=1)
    assert values(top_df) == [(0, 2, 1), (0, 2, 1), (1, 2, 1), (1, 2, 1)]
    assert "Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    fact_df = spark.range(900, numPartitions=4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id % 5 AS x"
    )
    dim_df = spark.range(0, 900, 7).selectExpr(
        "int(id) AS key", "explode(array('p', 'q')) AS label"
    )
    assert values(salted_join(fact_df, dim_df, ["key"], how)) == values(
        fact_df.join(dim_df, ["key"], how)
    )


def test_salted_join_distributes_duplicate_hot_key_rows_across_partitions(
    spark, no_broadcast
):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        fact_df = spark.range(60_000, numPartitions=32).selectExpr(
            "IF(id % 3 = 0, 1, id) AS key"
        )
        joined_df = join_dimension(
            fact_df, spark.range(60_000).toDF("key"), ["key"], "inner"
        )
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 6_000


@pytest.mark.parametrize("limit, is_broadcast", [(1_000_000, True), (100, False)])
def test_join_dimension_broadcasts_only_within_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("tidebook.operators.joins.MAX_BROADCAST_BYTES", limit)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joined_df = join_dimension(spark.range(5000), spark.range(500), ["id"], "inner")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 500


def test_percent_of_total_is_null_when_total_is_zero(spark):
    df = make_df(
        spark, "team string, amount int", [("a", 1), ("a", 3), ("b", 2), ("b", -2)]
    )
    assert values(with_percent_of_total(df, "amount", ["team"]), "share_pct") == [
        None,
        None,
        25.0,
        75.0,
    ]
    assert values(with_percent_of_total(df, "amount"), "share_pct") == [
        -50.0,
        25.0,
        50.0,
        75.0,
    ]


def test_duplicate_key_raises_constraint_violation(spark):
    assert_no_violations(repeated_keys(spark.range(3), ["id"]), "ids repeat")
    with pytest.raises(ConstraintViolationError, match="ids repeat"):
        assert_no_violations(
            repeated_keys(spark.range(3).union(spark.range(1)), ["id"]), "ids repeat"
        )
