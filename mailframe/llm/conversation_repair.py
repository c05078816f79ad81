"""Audit conversations for faults and repair them into alternating user and assistant turns.

A valid conversation is empty, or has an optional system turn followed by user/assistant pairs; roles are identified
by their first letter. Auditing uses a few bytes per turn and shuffles no text. It finds the minimum-cost edit script
(`turn_alignment`): Keep, Rerole, Delete, or Insert an empty turn. Applying the edits shuffles the text once.

Turns are processed with window functions, which can spill to disk. Only a conversation's `shape` and `audit` strings,
one letter per turn, must fit in memory, and alignment time is linear in their length. See `normalise_turns` for null
handling and tie-breaking.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_if,
    element_at,
    expr,
    lag,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    split,
    substring,
    upper,
    when,
)

from mailframe.llm.turn_alignment import MUST_GO, OTHER_ROLE, cheapest_audit
from mailframe.llm.turns import TURN_ORDER, normalise_turns

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_SHAPE_CACHE_SIZE = 20_000


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Return conv_id, the COUNT_COLUMNS and `audit` for each conversation in `turns` (conv_id, turn, role, text).

    Each turn counts only toward its first matching fault: `blank` if its text is null, empty or ASCII whitespace;
    `duplicate` if the same role and text occurred earlier, as with a duplicate row; and `truncated` if its text, of any
    length, does not end in . ! or ?. `gaps` counts the missing turn numbers between the first and last turn (null on
    bigint overflow), and `illegal` counts invalid role transitions between adjacent turns.

    `audit` is the minimum-cost edit script, one letter per edit, and deletes all blank and duplicate turns. Ties are
    broken by ASCII order. Other columns are ignored, and empty input returns no rows.
    """
    last_char = right(rtrim("text", lit(string.whitespace)), lit(1)).alias("last")
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    )
    fault = (
        when(col("last") == "", "blank")
        .when(col("repeats"), "duplicate")
        .when(~col("last").isin(*".!?"), "truncated")
    )
    role_initial = substring("role", 1, 1)
    turn_window = _ordered_turn_window("repeats")
    role_code = when(role_initial.isin(*"uas"), role_initial).otherwise(OTHER_ROLE)
    classified_df = (
        normalise_turns(turns)
        .select("conv_id", *TURN_ORDER, last_char)
        .repartition("conv_id")
        .withColumn("repeats", is_duplicate)
        .select(
            "conv_id",
            "turn",
            fault.alias("fault"),
            when(fault.isNull(), role_code)
            .when(fault == "truncated", upper(role_code))
            .otherwise(MUST_GO)
            .alias("letter"),
            row_number().over(turn_window).alias("place"),
            (col("turn") != lag("turn").over(turn_window)).alias("moves_on"),
            concat(lag(role_initial).over(turn_window), role_initial).alias(
                "neighbours"
            ),
        )
    )
    align_udf = arrow_udf(_align, "cost long, audit string").asNondeterministic()
    return (
        classified_df.groupBy("conv_id")
        .agg(
            expr(
                "IF(count(turn) = 0, 0, try_subtract(max(turn) - count_if(moves_on), min(turn))) AS gaps"
            ),
            *(
                count_if(col("fault") == fault_type).alias(fault_type)
                for fault_type in FAULT_TYPES
            ),
            count_if(~col("neighbours").isin(*_VALID_ROLE_TRANSITIONS)).alias(
                "illegal"
            ),
            expr("listagg(letter) WITHIN GROUP (ORDER BY place) AS shape"),
        )
        .withColumn("best", align_udf("shape"))
        .select("conv_id", "gaps", *FAULT_TYPES, "illegal", "best.*")
    )


def apply_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Apply the edits from `audit_conversations` to `turns`, returning (conv_id, turn, role, text, edit, original_turn).

    Turns are renumbered from 0. `edit` is K, R or I; an inserted turn has empty text and a null `original_turn`. Text is
    never truncated or modified. Conversations that are missing from `audits`, or have all turns deleted, yield no rows.
    """
    # Group each insertion with the turn that follows it; trailing insertions go with the last turn.
    edit_plans_df = audits.selectExpr(
        "conv_id",
        "regexp_extract_all(audit, 'I*[DKR](?:I+$)?', 0) AS edits",
        "length(replace(audit, 'D', '')) AS n_turns",
    )
    edit = col("edit")
    new_turn = (
        row_number().over(Window.partitionBy("conv_id").orderBy("place", "step")) - 1
    )
    expected_role = when((col("n_turns") - new_turn) % 2 == 0, "user").otherwise(
        "assistant"
    )
    return (
        normalise_turns(turns)
        .withColumn("place", row_number().over(_ordered_turn_window()))
        .join(edit_plans_df.hint("merge"), "conv_id")
        .withColumn("edits", element_at("edits", col("place")))
        .select("*", posexplode(split("edits", "")).alias("step", "edit"))
        .filter(edit != "D")
        .select(
            "conv_id",
            new_turn.cast("long").alias("turn"),
            when(edit == "K", col("role")).otherwise(expected_role).alias("role"),
            when(edit != "I", col("text")).otherwise("").alias("text"),
            "edit",
            when(edit != "I", col("turn")).alias("original_turn"),
        )
    )


def _ordered_turn_window(*tiebreakers: str) -> WindowSpec:
    return Window.partitionBy("conv_id").orderBy(*TURN_ORDER, *tiebreakers)


def _align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    cached_audit = functools.lru_cache(_SHAPE_CACHE_SIZE)(cheapest_audit)
    for shapes in batches:
        yield pa.array(
            map(cached_audit, shapes.to_pylist()),
            pa.struct({"cost": pa.int64(), "audit": pa.string()}),
        )
