"""Tests that the prefix trie matches brute force regardless of shard boundaries. All chat turns are synthetic."""

import random

import pytest

from tests.building import make_df, session_settings, values
from tests.llm import brute_force
from tests.llm.samples import sort_rows, add_colliding_columns
from tidebook.llm.prefix_trie import build_prefix_trie, with_end_digests
from tidebook.llm.ternary_tree import ROOT, TernaryTree

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_trie_rows(
    spark, conversations: dict[int, list[tuple]], **options
) -> list[tuple]:
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids_df = make_df(spark, "conv_id bigint", zip(conversations))
    trie = build_prefix_trie(make_df(spark, TURNS_SCHEMA, rows), conv_ids_df, **options)
    return sort_rows(with_end_digests(trie).drop("turn_length").collect())


def test_median_insertion_keeps_tree_balanced():
    tree = TernaryTree()
    nodes = tree.insert_balanced([[symbol, 7] for symbol in range(1023)])

    def height(node: int) -> int:
        return (
            0
            if node == ROOT
            else 1 + max(height(tree.lower[node]), height(tree.higher[node]))
        )

    assert height(tree.equal[ROOT]) == 10 and len(tree) == 1 + 2 * 1023
    assert tree.insert([5, 7]) == nodes[5] and dict(tree.walk())[
        nodes[5]
    ] == tree.insert([5])


@pytest.mark.parametrize("shard_turns", [1, 23, 10_000])
def test_trie_matches_brute_force_for_any_shard_size(spark, no_broadcast, shard_turns):
    rng = random.Random(shard_turns)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "é👍 again"),
        ("us", "erhi"),
        ("", ""),
    ]
    conversations = {
        n: rng.choices(turns, [9, 3, 2, 1, 1], k=rng.randrange(7))
        for n in range(-20, 180)
    }
    conversations |= dict.fromkeys(range(1000, 1100), turns[:3])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_trie_rows(spark, conversations, shard_turns=shard_turns)
    assert actual == sort_rows(brute_force.compute_prefix_trie(conversations))


def test_long_conversations_do_not_hit_recursion_limit(spark):
    prefix = [("user", f"{n:04}") for n in range(3000)]
    actual = collect_trie_rows(
        spark,
        {1: prefix, 2: [*prefix, ("user", "x" * 300_000)], 3: prefix[:10]},
        shard_turns=2000,
    )
    assert (
        len(actual) == 3002
        and (1, 0, None, 3, 1, 1, 4 * 3010, brute_force.sha256("")) in actual
    )


def test_trie_is_deterministic_with_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, 5, "user", "b"),
        (1, None, None, "a"),
        (1, 5, "user", "b"),
        (2, 0, "", "a"),
        (2, 1, "user", "b"),
        (3, 0, "user", "x"),
        (3, 0, "user", "y"),
        (3, 1, "user", None),
        (4, 0, "user", "y"),
        (4, 0, "user", "x"),
        (4, 1, "user", ""),
        (None, 0, "user", "nobody's"),
    ]
    trie = build_prefix_trie(
        add_colliding_columns(make_df(spark, TURNS_SCHEMA, rows)).selectExpr(
            "*", "1 AS path", "2 AS step"
        )
    )
    assert values(
        trie.nodes, "conv_id", "depth", "n_convs", "turn_length", "saved_tokens"
    ) == [
        (1, 0, 4, 0, 4),
        (1, 1, 2, 1, 2),
        (1, 2, 2, 1, 1),
        (1, 3, 1, 1, 0),
        (3, 1, 2, 1, 2),
        (3, 2, 2, 1, 1),
        (3, 3, 2, 0, 0),
    ]
    assert values(trie.ends, "member", "conv_id", "depth") == [
        (1, 1, 3),
        (2, 1, 2),
        (3, 3, 3),
        (4, 3, 3),
    ]


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_only_root(spark):
    assert collect_trie_rows(spark, {}) == []
    assert collect_trie_rows(spark, {10: [], 9: []}) == [
        (9, 0, None, 2, 0, 1, 0, brute_force.sha256("9,10"))
    ]
