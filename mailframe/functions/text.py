"""Unicode-aware text helpers. By default, Spark's `trim` removes only ASCII spaces."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
)

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# The same characters, for use inside a regex character class.
SPACES = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"


def strip(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Remove `characters` from both ends."""
    return btrim(text, lit(characters))


def collapse_to_spaces(text: Column | str, characters: str = SPACES) -> Column:
    """Replace each run of `characters` (the contents of a regex character class) with one space, then trim."""
    return trim(regexp_replace(text, f"[{characters}]+", " "))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def words(*fields: Column | str) -> Column:
    """Tokenize `fields` into lower-cased runs of letters. A word never spans two fields."""
    # The dotted capital I would lower-case to a letter plus a combining mark, splitting the word in two.
    text = replace(concat_ws(" ", *fields), lit("İ"), lit("I"))
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once, regardless of how many times `body` references it."""
    return transform(array(value), body)[0]
