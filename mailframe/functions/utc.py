"""Calendar parts of a timestamp in UTC.

Spark's `to_date`, `hour` and `date_format` use the session time zone. These functions work from epoch
seconds, so they return the same result in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    replace,
    substring_index,
    timestamp_add,
    trunc,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
UNDATED = "undated"


def to_epoch_day(timestamp: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(to_epoch_day(timestamp))


def hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month. It is cheap to group by; format it afterwards with `month_label`."""
    return trunc(date(timestamp), "month")


def month_label(date_col: Column) -> Column:
    """Format a date as YYYY-MM, or 'undated' if it is null."""
    return coalesce(substring_index(date_col.cast("string"), "-", 2), lit(UNDATED))


def epoch() -> Column:
    """Return the Unix epoch as a TIMESTAMP_NTZ literal."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SSZ."""
    utc_string = timestamp_add("SECOND", unix_seconds(timestamp), epoch()).cast(
        "string"
    )
    return concat(replace(utc_string, lit(" "), lit("T")), lit("Z"))
