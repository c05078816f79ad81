"""Extract the headers and body from RFC 822 message text.

Every repeated group in these patterns is possessive. Java matches those iteratively instead of
recursively, so a header folded over thousands of lines cannot overflow the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    substr,
    when,
)

from mailframe.functions import decoding

_REST_OF_LINE = r"[^\r\n]*+"
_LINE_BREAK = r"(?>\r\n?|\n)"
_HEADER_BLOCK = (
    rf"\A(?>(?:[!-9;-~]*+:|[ \t]|From ){_REST_OF_LINE}{_LINE_BREAK}?)*+{_LINE_BREAK}?"
)
_FOLDED_VALUE = rf"[ \t]*+((?>{_REST_OF_LINE}{_LINE_BREAK}(?=[ \t]))*+{_REST_OF_LINE})"
# A "From " line at the end of the header block is the first line of the body, not an envelope line.
_TRAILING_FROM_LINE = (
    rf"(From (?<=[\r\n]From ){_REST_OF_LINE}{_LINE_BREAK}?+){_LINE_BREAK}?\z"
)
_NESTED_BODY = r"content-type:\s*(?:multipart|message)/"
_CONTAINER = r"content-type:\s*(?:multipart/|message/rfc822)"
_STRUCTURED_BODY = rf"(?:{_CONTAINER}|content-transfer-encoding:\s*(?:{'|'.join(decoding.TRANSFER_ENCODINGS)}))"
_MESSAGE_ID = "<[^<>]++>"


def header_block(message: Column | str) -> Column:
    """Extract the leading header, continuation and envelope lines, including the terminating blank line.

    A bare CR counts as a line break.
    """
    return regexp_extract(message, _HEADER_BLOCK, 0)


def extract_header_value(block: Column | str, name: str) -> Column:
    """Return the raw, folded value of the first `name` header (case-insensitive), or an empty string if absent."""
    return regexp_extract(
        block, _build_line_prefix_pattern(f"{name}:") + _FOLDED_VALUE, 1
    )


def extract_body_text(message: Column, block: Column) -> Column:
    """Extract the message's text body. Only nested MIME and transfer-encoded messages go through a Python UDF."""
    decoded_body = decoding.decode_mime_body(
        when(block.rlike(_build_line_prefix_pattern(_STRUCTURED_BODY)), message)
    )
    plain_body = concat(
        regexp_extract(block, _TRAILING_FROM_LINE, 1),
        substr(message, length(block) + 1),
    )
    return coalesce(decoded_body, plain_body)


def attachments(message: Column, block: Column) -> Column:
    """Apply `decoding.extract_attachments` to the message, or return null if it has no MIME subparts."""
    return decoding.extract_attachments(
        when(block.rlike(_build_line_prefix_pattern(_NESTED_BODY)), message)
    )


def extract_referenced_ids(header: Column | str) -> Column:
    """Return all message IDs in a reply header, including their angle brackets."""
    return regexp_extract_all(header, lit(_MESSAGE_ID), 0)


def extract_first_referenced_id(header: Column | str) -> Column:
    """Return the first message ID in a reply header, including its angle brackets, or null if there is none."""
    return regexp_substr(header, lit(_MESSAGE_ID))


def _build_line_prefix_pattern(prefix: str) -> str:
    """Build a case-insensitive regex that skips to the first line starting with `prefix`."""
    return rf"(?i)\A(?>(?!{prefix}){_REST_OF_LINE}{_LINE_BREAK})*+{prefix}"
