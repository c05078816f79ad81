"""Parse address lists, normalize addresses and extract their domains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    when,
)

from mailframe.functions import decoding
from mailframe.functions.text import SPACES, null_if_empty, strip

# Nearly all headers use only these regular forms:  a@x   a@x (Name)   <a@x>   Some Name <a@x>   "Name" <a@x>
_OPTIONAL_WHITESPACE = r"[ \t\r\n]*+"
_WORD = rf'[^()<>@,:;"\[\]\\{SPACES}]++'
_ADDRESS = f"{_WORD}(?:@{_WORD})?+"
_ENTRY = (
    rf'(?>(?:"[^"\\\r]*+"|{_WORD}(?: {_WORD})*+)?+{_OPTIONAL_WHITESPACE}<{_ADDRESS}>'
    rf'|{_ADDRESS}(?: \([^()",\\\r]*+\))?+)'
)
_REGULAR_LIST = rf"\A{_OPTIONAL_WHITESPACE}(?:{_ENTRY}(?:,{_OPTIONAL_WHITESPACE}{_ENTRY})*+)?+{_OPTIONAL_WHITESPACE}\z"

# In a header that matches _REGULAR_LIST, each match of these patterns spans one entry.
_ENTRY_ADDRESS = rf'\G{_OPTIONAL_WHITESPACE}(?:(?:"[^"]*+"|[^",<(]*+){_OPTIONAL_WHITESPACE}<)?+({_ADDRESS})[^,]*+,?'
_ENTRY_NAME = (
    rf'\G{_OPTIONAL_WHITESPACE}(?!\z)(?:"|[^",<(]*+\()?+'
    rf'((?<=")[^"]*+|(?<=\()[^)]*+|[^,<]*?(?={_OPTIONAL_WHITESPACE}<)|)[^,]*+,?'
)


def parse_address_list(header: Column) -> Column:
    """Parse a header into an ordered array of (raw_name, address), skipping empty addresses.

    Regular lists are parsed in the JVM. Groups, escapes, nested comments and malformed lists fall back to
    the full RFC 822 parser, which returns no entries for a list that fails strict validation.
    """
    regex_entries = arrays_zip(
        regexp_extract_all(header, lit(_ENTRY_NAME), 1),
        regexp_extract_all(header, lit(_ENTRY_ADDRESS), 1),
    ).cast("array<struct<raw_name: string, address: string>>")
    return coalesce(
        decoding.parse_irregular_address_list(
            when(~header.rlike(_REGULAR_LIST), header)
        ),
        regex_entries,
    )


def normalize_address(address: Column | str) -> Column:
    """Trim and lower-case an address, returning null if the result is empty."""
    return null_if_empty(lower(strip(address)))


def extract_domain(email: Column | str) -> Column:
    """Return the text after the first '@' of a normalized address, or null if it is missing or blank."""
    return null_if_empty(regexp_extract(email, rf"(?s)\A[^@]*+@[{SPACES}]*+(.*)", 1))
