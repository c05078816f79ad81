"""Helpers for synthetic conversations, and brute-force reference implementations of the conversation operators."""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
import string
from collections import Counter, defaultdict

import pyarrow as pa

from mailframe.sources.scratch import materialize

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_df(spark, rows: list[tuple]):
    """Build a materialized DataFrame of turns, with extra columns whose names collide with the operators' columns."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_names = """
        digest opening last step path place tokens depth name parent ends audit cost edit edits letter repeats fault
    """
    extra_columns = (
        f"'extra' AS `{name}`" for name in [*conflicting_names.split(), "odd.name"]
    )
    return materialize(spark.createDataFrame(table).repartition(3)).selectExpr(
        "*", *extra_columns
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def conversations(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Group rows by conv_id into sorted lists of (turn, role, text)."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(turns, key=lambda row: (row[0] is not None, row))
        for conv_id, turns in turns_by_conv.items()
    }


def expected_trie_nodes(
    chats: dict[int, list[tuple]], count_tokens=lambda text: len(text.encode())
) -> list[dict]:
    ids_by_prefix = defaultdict(list)
    ids_by_full_path = defaultdict(list)
    for conv_id, turns in sorted(chats.items()):
        path = tuple(turn[1:] for turn in turns)
        ids_by_full_path[path].append(conv_id)
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves = Counter()
    saved_tokens = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * count_tokens(prefix[-1][1]) if prefix else 0
            )
    return [
        {
            "conv_id": ids[0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_convs": len(ids),
            "n_children": n_children[prefix],
            "n_leaves": n_leaves[prefix],
            "saved_tokens": saved_tokens[prefix],
            "ends": ids_by_full_path[prefix],
            "ends_sha256": sha256(",".join(map(str, ids_by_full_path[prefix]))),
        }
        for prefix, ids in ids_by_prefix.items()
    ]


def find_min_cost_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Return the minimum (cost, audit) for (role initial, fault) turns by trying every edit in every grammar state."""

    @functools.cache
    def solve_suffix(
        position: int, prev_role: str, n_inserted: int
    ) -> tuple[float, str]:
        expected_role = "a" if prev_role == "u" else "u"
        candidates = [(float("inf"), "")]

        def add_candidate(cost: int, edit: str, *state) -> None:
            candidates.append(
                (cost + solve_suffix(*state)[0], edit + solve_suffix(*state)[1])
            )

        if n_inserted < 3:
            add_candidate(5, "I", position, expected_role, n_inserted + 1)
        if position == len(turns):
            return min(candidates + [(0, "")] * (prev_role in ("", "a")))
        role, fault = turns[position]
        add_candidate(2, "D", position + 1, prev_role, 0)
        if fault in (None, "truncated"):
            add_candidate(1 + 5 * bool(fault), "R", position + 1, expected_role, 0)
            if role == expected_role or (role, prev_role) == ("s", ""):
                add_candidate(5 * bool(fault), "K", position + 1, role, 0)
        return min(candidates)

    for position, prev_role in itertools.product(
        reversed(range(len(turns) + 1)), ["", *"sua"]
    ):
        solve_suffix(position, prev_role, 0)
    return solve_suffix(0, "", 0)


def expected_repair(conv_id: int, turns: list[tuple]) -> dict:
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(string.whitespace)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(next(filter(checks.get, checks), None))
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    turn_numbers = {turn for turn, *_ in turns} - {None}
    cost, audit = find_min_cost_edits(list(zip(initials, faults)))

    repaired, source_turns = [], iter(turns)
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(source_turns)
        expected_role = (
            "assistant" if repaired and repaired[-1][2].startswith("u") else "user"
        )
        if edit != "D":
            repaired.append(
                (
                    conv_id,
                    len(repaired),
                    role if edit == "K" else expected_role,
                    text,
                    edit,
                    turn,
                )
            )
    assert re.fullmatch("(s?(ua)+)?", "".join(row[2][0] for row in repaired))
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            prev + curr not in ("su", "ua", "au")
            for prev, curr in itertools.pairwise(initials)
        ),
        "cost": cost,
        "audit": audit,
        "repaired": repaired,
        "repaired_sha256": sha256(
            "\n".join(f"{role}:{text}" for _, _, role, text, *_ in repaired)
        ),
    }
