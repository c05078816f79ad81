"""Case-insensitive LIKE-style patterns: '%' matches any run of characters, '_' matches one, and the rest is literal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    expr,
    greatest,
    instr,
    left,
    lit,
    lower,
    regexp_count,
    replace,
    substring,
)

from mailframe.functions.text import let

CONTEXT_CHARS_BEFORE = 40
CONTEXT_LENGTH = 160


def email_matches(pattern: str) -> Column:
    """Return whether the pattern matches the entire `subject` or the entire `body`."""
    return expr(
        f"({_build_match_sql('lower(subject)', pattern)}) OR ({_build_match_sql('lower(body)', pattern)})"
    )


def text_matches(column: str, pattern: str) -> Column:
    """Return whether the pattern matches the entire value of a string column."""
    return expr(_build_match_sql(f"lower({column})", pattern))


def matching_patterns(lowercase_column: str, patterns: Sequence[str]) -> Column:
    """Return an array of the `patterns` that match a column, which must already be lower-cased."""
    match_exprs = (
        f"IF({_build_match_sql(lowercase_column, pattern)}, {_to_sql_literal(pattern)}, NULL)"
        for pattern in patterns
    )
    return array_compact(expr(f"array({', '.join(match_exprs)})").cast("array<string>"))


def context(body: Column, pattern: str) -> Column:
    """Return a snippet around the first literal occurrence of the pattern, or the start of the body if not found."""

    def extract_snippet(match_position: Column) -> Column:
        # U+0130 is the only letter that lower-cases to two code points, which shifts later positions.
        expanded_body = replace(body, lit("İ"), lit("iİ"))
        shift = regexp_count(left(expanded_body, match_position), lit("İ"))
        return substring(
            body,
            greatest(lit(1), match_position - shift - CONTEXT_CHARS_BEFORE),
            CONTEXT_LENGTH,
        )

    return let(instr(lower(body), pattern.strip("%").lower()), extract_snippet)


def _build_match_sql(lowercase_expr: str, pattern: str) -> str:
    """Build a SQL predicate that matches `lowercase_expr` against a pattern.

    Spark's LIKE backtracks over every possible position of a pattern's segments, which can take minutes on a
    long body. The leftmost match is always sufficient, so atomic groups commit to it and keep matching linear.
    """
    segments = pattern.lower().split("%")
    longest_literal = max(
        (literal for segment in segments for literal in segment.split("_")), key=len
    )
    contains_sql = f"contains({lowercase_expr}, {_to_sql_literal(longest_literal)})"
    if segments == ["", longest_literal, ""]:
        return contains_sql
    first, *rest = (
        "".join("." if char == "_" else f"\\x{{{ord(char):x}}}" for char in segment)
        for segment in segments
    )
    regex = rf"(?s)\A{first}" + "".join(f"(?>.*?{segment})" for segment in rest[:-1])
    if not rest:
        regex += r"\z"
    elif rest[-1]:
        regex += rf".*{rest[-1]}\z"
    return f"{contains_sql} AND rlike({lowercase_expr}, {_to_sql_literal(regex)})"


def _to_sql_literal(text: str) -> str:
    """Encode text as a hexadecimal SQL literal, so quotes, backslashes and ${variable} are never parsed as syntax."""
    return f"STRING(X'{text.encode().hex()}')"
