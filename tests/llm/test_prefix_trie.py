"""The sharded trie against a dictionary of all prefixes. All chat turns are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length

from mailframe.llm import jobs
from mailframe.llm.parentheses import BalancedParenthesesTree
from mailframe.llm.prefix_trie import build_prefix_trie
from mailframe.llm.turns import EMPTY_SHA256
from tests.llm.chats import conversations, sha256, expected_trie_nodes, make_turns_df
from tests.support import assert_rows_equal, settings, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    messages = [
        ("user", "hi"),
        ("user", "hi"),
        ("user", "é🙂"),
        ("use", "rhi"),
        (None, "hi"),
        ("", None),
        ("", ""),
    ]
    conv_ids = [*range(-40, 200), 2**63 - 1, -(2**63)]
    rows = [
        (conv_id, turn * 3, *rng.choice(messages))
        for conv_id in conv_ids
        for turn in range(rng.randint(1, 5))
    ]
    rows += [
        (300 + copy, turn, "user", str(turn))
        for copy in range(4)
        for turn in range(150 + copy // 2)
    ]
    rows += [
        (400 + copy, 0, "user", "long " * 300_000 + "ab"[copy // 2])
        for copy in range(3)
    ]
    tied_turns = [
        (conv_id, turn, "user", text)
        for conv_id in (500, 501)
        for turn in (None, 1)
        for text in "cab"
    ]
    return [
        *rows,
        *tied_turns,
        *rng.sample(rows[:600], 30),
        (None, 0, "user", "in no conversation"),
    ]


@pytest.mark.parametrize(
    ("size", "deepening"),
    [(1, 0), (2, 0), (64, 1), (64, 0), (3000, 0.5), (3000, 0.99), (700, 1)],
)
def test_balanced_parentheses_tree_matches_stack_based_reference(size, deepening):
    rng, depths = random.Random(size), [0]
    while len(depths) < size:
        depths.append(
            depths[-1] + 1
            if rng.random() < deepening
            else rng.randint(1, max(1, depths[-1]))
        )
    parens, stack, close_positions, parents = "", [], {}, []
    for node, depth in enumerate([*depths, 0]):
        while len(stack) > depth:
            close_positions[stack.pop()], parens = len(parens), parens + ")"
        parents.append(stack[-1] if stack else 0)
        stack, parens = [*stack, node], parens + "("

    tree = BalancedParenthesesTree(np.array(depths))
    assert tree.find_close(tree.openings()).tolist() == [
        close_positions[node] for node in range(size)
    ]
    assert tree.parents().tolist() == parents[:-1]
    assert tree.leaf_rank(np.arange(2 * size)).tolist() == [
        parens[: position + 1].count("()") for position in range(2 * size)
    ]


@pytest.mark.parametrize("shard_turns", [1, 11, 100_000])
def test_merged_trie_matches_reference_for_any_shard_size(
    spark, rows, as_if_large, shard_turns
):
    trie = build_prefix_trie(
        make_turns_df(spark, rows),
        spark.range(198, 204).toDF("conv_id"),
        shard_turns=shard_turns,
    )
    expected = expected_trie_nodes(
        {conv_id: [] for conv_id in range(198, 204)} | conversations(rows)
    )
    assert_rows_equal(trie.nodes, expected)
    endings = collect_sorted_tuples(trie.endings.withColumn("ends", explode("ends")))
    assert endings == sorted(
        (node["conv_id"], node["depth"], end)
        for node in expected
        for end in node["ends"]
    )


def test_turns_can_be_weighted_by_custom_token_column(spark, rows):
    turns_df = make_turns_df(spark, rows).withColumn("tokens", length("text"))
    assert_rows_equal(
        build_prefix_trie(turns_df, tokens=col("tokens")).nodes,
        expected_trie_nodes(conversations(rows), len),
    )


def test_report_hashes_conversation_ids_ending_at_each_node(spark, rows):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            jobs.build_prefix_report(make_turns_df(spark, rows)),
            expected_trie_nodes(conversations(rows)),
        )


def test_heavily_duplicated_conversation_is_split_across_shards(spark, as_if_large):
    duplicates_df = spark.range(150_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hello' AS text"
    )
    endings_df = build_prefix_trie(duplicates_df, shard_turns=10_000).endings
    assert endings_df.agg(F.max(F.size("ends"))).first()[0] <= 20_000
    assert collect_sorted_tuples(jobs.build_prefix_report(duplicates_df)) == [
        (0, 0, None, 150_000, 1, 1, 149_999 * 5, EMPTY_SHA256),
        (
            0,
            1,
            0,
            150_000,
            0,
            1,
            149_999 * 5,
            sha256(",".join(map(str, range(150_000)))),
        ),
    ]


def test_empty_turns_produce_at_most_a_root_node(spark):
    assert jobs.build_prefix_report(make_turns_df(spark, [])).collect() == []
    report_df = jobs.build_prefix_report(
        make_turns_df(spark, []), spark.range(9, 11).toDF("conv_id")
    )
    assert collect_sorted_tuples(report_df) == [
        (9, 0, None, 2, 0, 1, 0, sha256("9,10"))
    ]
