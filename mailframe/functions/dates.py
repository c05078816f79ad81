"""Parse Date headers.

Spark's datetime patterns don't suit email: they reject weekdays and comments, keep year 0001, apply daylight
saving to 'PST' and roll second 60 over. This module extracts the fields and computes the timestamp itself.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    find_in_set,
    from_json,
    get,
    least,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    substring,
    timestamp_seconds,
    try_make_timestamp_ntz,
    upper,
    when,
)

from mailframe.functions import utc

# Time zone abbreviations that email software treats as fixed offsets, as hhmm. Any other name is treated as UTC.
ZONE_OFFSETS = {
    "AST": -400,
    "ADT": -300,
    "EST": -500,
    "EDT": -400,
    "CST": -600,
    "CDT": -500,
    "MST": -700,
    "MDT": -600,
    "PST": -800,
    "PDT": -700,
}

_MONTHS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
_LONG_MONTHS = (
    "january|february|march|april|june|july|august|september|october|november|december"
)
_MONTH = f"({_LONG_MONTHS}|{_MONTHS})"
_WEEKDAY = r"\s*+(?:\S*,|(?:mon|tue|wed|thu|fri|sat|sun)\s)?+\s*+"
_MAX_EPOCH_SECONDS = 253_402_300_799

# Matches dates with the year last, such as 'Tue Mar 7 09:05:00 EST 2023'.
_YEAR_LAST = rf"(?i)\A{_WEEKDAY}{_MONTH}\s++(\d\d?)\s++(\d\d?:[\d:]++)\s++(?:(\D\S*+)\s++)?(\d++)(?!\S)"
# Matches '7 Mar 2023 09:05 -0500 (EST)', including the legacy date formats '7-Mar-23' and 'March 7, 2023'.
_YEAR_BEFORE_TIME = (
    rf"(?is)\A{_WEEKDAY}(?:(\d\d?)(?:\s++|-){_MONTH}(?:\s++|-)|{_MONTH}\s++(\d\d?),?\s++)"
    r"0*(\d{1,4}),?\s++(\d\d?)[:.](\d\d?)(?:[:.](\d\d?))?,?(?=[\s+-]|\z)\s*+([^\s(]*+).*|\A.+"
)
_DAY, _MONTH_NAME, _YEAR, _HOUR, _MINUTE, _SECOND, _ZONE = range(7)


def date_fields(header: Column | str) -> Column:
    """Split a Date header into the array that `timestamp_from_fields` expects. Select it as a separate column."""
    reordered = regexp_replace(header, _YEAR_LAST, "$2 $1 $5 $3 $4")
    return split(
        regexp_replace(reordered, _YEAR_BEFORE_TIME, "$1$4 $2$3 $5 $6 $7 0$8 $9"), " "
    )


def timestamp_from_fields(fields: Column) -> Column:
    """Build a timestamp from the output of `date_fields`, or return null if the fields are missing or invalid."""

    def get_int_field(position: int) -> Column:
        return get(fields, position).try_cast("int")

    year = get_int_field(_YEAR)
    second = get_int_field(_SECOND)
    local_timestamp = try_make_timestamp_ntz(
        year + when(year < 69, 2000).when(year < 100, 1900).otherwise(0),
        find_in_set(
            lower(substring(get(fields, _MONTH_NAME), 1, 3)),
            lit(_MONTHS.replace("|", ",")),
        ),
        get_int_field(_DAY),
        get_int_field(_HOUR),
        get_int_field(_MINUTE),
        when(second < 60, second),
    )
    epoch_seconds = (local_timestamp - utc.epoch()).cast("long") - _offset_seconds(
        get(fields, _ZONE)
    )
    overflow_sentinel = lit(_MAX_EPOCH_SECONDS + 1)
    return timestamp_seconds(
        nullif(least(epoch_seconds, overflow_sentinel), overflow_sentinel)
    )


def _offset_seconds(zone: Column) -> Column:
    """Return the offset in seconds east of UTC, or null if its magnitude is 24 hours or more."""
    named_offset = from_json(lit(json.dumps(ZONE_OFFSETS)), "map<string, double>")[
        upper(zone)
    ]
    hhmm = when(zone.rlike(r"\A[+-]?\d++\z"), zone.cast("double")).otherwise(
        coalesce(named_offset, lit(0))
    )
    seconds = (hhmm - hhmm % 100) * 36 + hhmm % 100 * 60
    return when(F.abs(seconds) < utc.SECONDS_PER_DAY, seconds.cast("long"))
