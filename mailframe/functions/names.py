"""Normalize email display names into readable personal names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    initcap,
    length,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
)

from mailframe.functions import decoding
from mailframe.functions.text import SPACES, WHITE_SPACE, let, collapse_to_spaces, strip

# A name that contains one of these is an organisation, so its comma doesn't indicate "Last, First" order.
ORGANISATION_WORDS = ("inc", "ltd", "dept", "department", "company")
# An X.500 directory name, such as </O=ACME/OU=WEST/CN=JDOE>.
DIRECTORY_NAME = rf"(?i)(?:<[{SPACES}]*+)?/?O=[^/>]++(?:/(?:OU|CN|GQ|DD)=[^/>]++)++>?"
# Fragments of directory names and addresses. A name containing one is replaced as soon as another is available.
NAME_ARTIFACTS = "(?i)/O=|CN=|<|>|@"
# Characters trimmed from both ends of a name, and word separators in the local part of an address.
STRIP_CHARS = WHITE_SPACE + "\"'()[]"
LOCAL_PART_SEPARATORS = rf"._\-+{SPACES}"

_LAST_COMMA_FIRST = (
    rf"(?is)\A(?!.*(?:{'|'.join(ORGANISATION_WORDS)}))([^,]*[^, ]) ?, ?(.+)"
)
_PLAIN_WORDS = r"\A(?>[A-Z]?[a-z]+ ?)*+\z"
_VALID_NAME = r"\A(?=[^@]*+\z)\P{L}*+\p{L}\P{L}*+\p{L}"


def clean_display_name(raw_name: Column, for_initial: Column | None = None) -> Column:
    """Decode a display name, remove directory artifacts, reorder "Last, First" and normalize capitalisation.

    Returns null if the result is an address or has fewer than two letters. A single character is treated
    as an initial and returns `for_initial`.
    """
    needs_decoding = raw_name.contains("=?") | raw_name.contains("&")
    text = coalesce(
        decoding.decode_display_name(when(needs_decoding, raw_name)), raw_name
    )
    text = regexp_replace(regexp_replace(text, DIRECTORY_NAME, ""), "<[^>]*+>", "")
    text = regexp_replace(
        collapse_to_spaces(strip(text, STRIP_CHARS)), _LAST_COMMA_FIRST, "$2 $1"
    )
    return let(
        _to_name_case(text),
        lambda name: when(name.rlike(_VALID_NAME), name).when(
            name.rlike(r"\A[^@]\z"), for_initial
        ),
    )


def derived_name(email: Column | str) -> Column:
    """Derive a name from the local part of a normalized address, or return null if it has fewer than two letters."""
    local_part = regexp_extract(email, r"\A([^@]*+)@", 1)
    return let(
        _to_name_case(collapse_to_spaces(local_part, LOCAL_PART_SEPARATORS)),
        lambda name: when(name.rlike(_VALID_NAME), name),
    )


def display_name(
    email: Column, raw_name: Column, x_from: Column | None = None
) -> Column:
    """Return the cleaned display name, falling back to the derived name, then to X-From if it isn't an address."""
    x_from_fallback = (
        []
        if x_from is None
        else [clean_display_name(when(~x_from.contains("@"), x_from))]
    )
    return coalesce(clean_display_name(raw_name), derived_name(email), *x_from_fallback)


def null_if_invalid_name(name: Column) -> Column:
    """Return the name if it is valid to store for a person, or null if it has angle brackets or a directory name."""
    return when(~name.rlike(f"{DIRECTORY_NAME}|[<>]"), name)


def name_quality_score(name: Column) -> Column:
    """Return the length a new name must exceed to replace this one, or 0 if this one is null or has artifacts."""
    return when(~name.rlike(NAME_ARTIFACTS), length(name)).otherwise(0)


def _to_name_case(text: Column) -> Column:
    """Capitalise the alphabetic segments of each word, as in O'Neil-Roy, preserving acronyms such as IBM."""

    def capitalise_segment(segment: Column) -> Column:
        return when(segment.rlike(r"\A\p{L}++[-']?\z"), initcap(segment)).otherwise(
            segment
        )

    def capitalise_word(word: Column) -> Column:
        is_acronym = word.rlike(
            r"(?s)\A(?=[^\p{IsLowercase}\p{Lt}]{3,}+\z).*\p{IsUppercase}"
        )
        return when(is_acronym, word).otherwise(
            array_join(transform(split(word, "(?<=[-'])"), capitalise_segment), "")
        )

    def capitalise_name(name: Column) -> Column:
        capitalised_by_word = array_join(
            transform(split(name, " "), capitalise_word), " "
        )
        return when(name.rlike(_PLAIN_WORDS), initcap(name)).otherwise(
            capitalised_by_word
        )

    return let(text, capitalise_name)
