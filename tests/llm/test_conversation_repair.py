"""Audits and repairs against a search of all edits. All chat turns are made up for the tests."""

import itertools
import random

import pytest

from mailframe.llm import jobs
from mailframe.llm.conversation_repair import apply_audits, audit_conversations
from mailframe.llm.turn_alignment import cheapest_audit
from mailframe.llm.turns import EMPTY_SHA256
from tests.llm.chats import (
    find_min_cost_edits,
    conversations,
    expected_repair,
    make_turns_df,
)
from tests.llm.corpus import get_shuffled_columns
from tests.support import assert_rows_equal, settings, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "admin",
        "User",
        "tool",
        "",
        None,
    ]
    texts = ["Why?", "So.\r\n", "No! ", "é.", "A.", "B.", "C.", "D.", "E."]
    texts += ["cut of", "dot.\xa0", "\xa0", " \t\v", "", None]
    rows = [
        (
            conv_id << 34,
            rng.choice([turn * 2] * 5 + [-3, 4, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(-50, 1500)
        for turn in range(rng.randint(1, 11))
    ]
    rows += [(1, turn, rng.choice(roles), f"Turn {turn}.") for turn in range(900)]
    rows += [
        (2, turn, "user", "long " * 300_000 + "ab"[turn // 2] + ".")
        for turn in range(3)
    ]
    return [
        *rows,
        *rng.sample(rows[:5000], 300),
        (3, None, "user", "?"),
        (None, 0, "user", "In no conversation."),
    ]


def brute_force_edits(shape):
    faults = (
        "blank" if turn == "x" else "truncated" if turn.isupper() else None
        for turn in shape
    )
    return find_min_cost_edits(list(zip(shape.lower(), faults)))


@pytest.mark.parametrize(
    ("shape", "best"),
    [
        ("", (0, "")),
        ("suaua", (0, "KKKKK")),
        ("s", (2, "D")),
        ("su", (2, "RR")),
        ("uau", (2, "KKD")),
        ("uua", (2, "DKK")),
        ("xsua", (2, "DKKK")),
        ("uA", (4, "DD")),
        ("uauauaauauauaua", (2, "KKKKKDKKKKKKKKK")),
    ],
)
def test_cheapest_audit_matches_known_examples(shape, best):
    assert cheapest_audit(shape) == best


def test_cheapest_audit_matches_brute_force_for_all_short_shapes():
    shapes = [
        "".join(turns)
        for size in range(5)
        for turns in itertools.product("uasoUASx", repeat=size)
    ]
    shapes += [
        "".join(turns)
        for size in range(5, 8)
        for turns in itertools.product("uas", repeat=size)
    ]
    assert [
        shape for shape in shapes if cheapest_audit(shape) != brute_force_edits(shape)
    ] == []


@pytest.mark.parametrize("widest_band", [1, 6, 10**6])
def test_long_shapes_match_brute_force_regardless_of_band_width(widest_band):
    rng = random.Random(1)
    for _ in range(60):
        shape = "".join(
            rng.choices(["ua", "ua", "au", "auau", *"uasoUx"], k=rng.randrange(150))
        )
        assert cheapest_audit(shape, widest_band) == brute_force_edits(shape)


def test_audits_and_repaired_turns_match_brute_force(spark, rows, as_if_large):
    turns_df = make_turns_df(spark, rows)
    expected = [expected_repair(*chat) for chat in sorted(conversations(rows).items())]
    audits_df = audit_conversations(turns_df)
    assert_rows_equal(audits_df, expected)
    assert collect_sorted_tuples(apply_audits(turns_df, audits_df)) == [
        turn for chat in expected for turn in chat["repaired"]
    ]


def test_insertions_are_applied_before_between_and_after_turns(spark):
    turns_df = make_turns_df(
        spark, [(1, 5, "agent", "A."), (1, 6, "tool", "T."), (1, 7, "user", "U.")]
    )
    assert collect_sorted_tuples(
        apply_audits(turns_df, spark.sql("SELECT 1L AS conv_id, 'IKIDIKI' AS audit"))
    ) == [
        (1, 0, "user", "", "I", None),
        (1, 1, "agent", "A.", "K", 5),
        (1, 2, "user", "", "I", None),
        (1, 3, "assistant", "", "I", None),
        (1, 4, "user", "U.", "K", 7),
        (1, 5, "assistant", "", "I", None),
    ]


def test_report_hashes_each_repair_and_shuffles_text_once(
    spark, rows, as_if_large, capsys
):
    turns_df = make_turns_df(spark, rows)
    chats = {conv_id: [] for conv_id in range(6)} | conversations(rows)
    report_df = jobs.build_repair_report(turns_df, spark.range(6).toDF("conv_id"))
    assert not any(
        "text" in columns
        for columns in get_shuffled_columns(audit_conversations(turns_df), capsys)
    )
    assert (
        sum("text" in columns for columns in get_shuffled_columns(report_df, capsys))
        == 1
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_rows_equal(report_df, [expected_repair(*chat) for chat in chats.items()])


def test_handles_large_conversation_with_many_cost_ties(spark):
    role_expr = "IF(substr('uauauaauauuaua', id % 14 + 1, 1) = 'u', 'user', 'assistant') AS role"
    turns_df = spark.range(70_000).selectExpr(
        "7 AS conv_id", "id AS turn", role_expr, "concat(id, '.') AS text"
    )
    (actual,) = jobs.build_repair_report(turns_df).collect()
    cost, audit = brute_force_edits("uauauaauauuaua")
    assert (actual.cost, actual.audit) == (5000 * cost, 5000 * audit)


def test_gap_count_is_null_on_overflow(spark):
    turns_df = make_turns_df(
        spark, [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    )
    assert collect_sorted_tuples(audit_conversations(turns_df)) == [
        (1, None, 0, 0, 0, 0, 0, "KK")
    ]


def test_report_handles_empty_input(spark):
    assert jobs.build_repair_report(make_turns_df(spark, [])).collect() == []
    report_df = jobs.build_repair_report(
        make_turns_df(spark, []), spark.range(1).toDF("conv_id")
    )
    assert collect_sorted_tuples(report_df) == [(0, 0, 0, 0, 0, 0, 0, "", EMPTY_SHA256)]
