"""Arrow UDFs that use Python's standard library for decoding that Spark has no built-in function for.

Callers pass null for every value that native column expressions can handle, so only the few irregular
values are sent to Python, in Arrow batches.
"""

from __future__ import annotations

import email.errors
import email.header
import email.message
import email.utils
import hashlib
import html
import quopri
import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from mailframe.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])

TRANSFER_ENCODINGS = (
    "base64",
    "quoted-printable",
    "uuencode",
    "x-uuencode",
    "uue",
    "x-uue",
)

_ADDRESS_LIST_TYPE = pa.list_(
    pa.struct([("raw_name", pa.string()), ("address", pa.string())])
)
_ATTACHMENTS_TYPE = pa.list_(
    pa.struct(
        {
            "file_name": pa.string(),
            "content_type": pa.string(),
            "n_bytes": pa.int64(),
            "content_sha256": pa.string(),
        }
    )
)


def decode_mime_body(message: Column) -> Column:
    """Decode the text body of a full message, returning an empty string if it is missing or malformed."""
    return _apply_decoder(_mime_body, pa.string(), message)


def extract_attachments(message: Column) -> Column:
    """Return (file_name, content_type, n_bytes, content_sha256) for each part marked as an attachment, depth first."""
    return _apply_decoder(_attachments, _ATTACHMENTS_TYPE, message)


def parse_irregular_address_list(header: Column) -> Column:
    """Parse any RFC 822 address list into (raw_name, address) entries, returning an empty array if it is malformed."""
    return _apply_decoder(_address_entries, _ADDRESS_LIST_TYPE, header)


def decode_display_name(name: Column) -> Column:
    """Decode the RFC 2047 encoded words and HTML entities in a display name."""
    return _apply_decoder(_unescaped_name, pa.string(), name)


def _apply_decoder(
    decode: Callable[[str], Any], return_type: pa.DataType, text: Column
) -> Column:
    """Apply `decode` as an Arrow UDF, calling it once per distinct non-null value in each batch."""

    def decode_batch(values: pa.Array) -> pa.Array:
        dict_array = values.dictionary_encode()
        return pa.array(
            [decode(value) for value in dict_array.dictionary.to_pylist()], return_type
        ).take(dict_array.indices)

    decode_batch.__name__ = decode.__name__.lstrip("_")
    return arrow_udf(decode_batch, from_arrow_type(return_type))(text)


class _BodyPart(email.message.Message):
    """Only message/rfc822 encloses a message. The parser would also take bounces, receipts and fragments apart."""

    def get_content_type(self) -> str:
        declared_type = email.message.Message.get_content_type(self)
        is_opaque = (
            declared_type.startswith("message/") and declared_type != "message/rfc822"
        )
        return "application/octet-stream" if is_opaque else declared_type


def _mime_body(text: str) -> str:
    # Malicious messages can raise anything from a codec error to RecursionError, and must not fail the load.
    try:
        part = _find_body_part(email.message_from_string(text, _BodyPart))
        return "" if part is None else _decode_part_text(part)
    except Exception:
        return ""


def _find_body_part(message: email.message.Message) -> email.message.Message | None:
    if not _is_container(message):
        return message
    leaves = (part for part in message.walk() if not _is_container(part))
    inline_parts = [
        leaf for leaf in leaves if leaf.get_content_disposition() != "attachment"
    ]
    return min(
        inline_parts,
        key=lambda leaf: leaf.get_content_type() != "text/plain",
        default=None,
    )


def _is_container(part: email.message.Message) -> bool:
    """Check the declared content type, so that a multipart with no parsed subparts is not treated as text."""
    return part.get_content_maintype() in ("multipart", "message")


def _decode_part_text(part: email.message.Message) -> str:
    charset = _resolve_charset(part.get_content_charset("utf-8"))
    data = _decode_transfer_encoding(part, charset)
    return (
        part.get_payload()
        if data is None
        else _replace_lone_surrogates(data.decode(charset, "replace"))
    )


def _decode_transfer_encoding(
    part: email.message.Message, charset: str
) -> bytes | None:
    """Return the part's decoded bytes, or None if it has no transfer encoding. Raise ValueError if decoding fails."""
    encoding = part.get("Content-Transfer-Encoding", "").strip().lower()
    payload = part.get_payload()
    if encoding not in TRANSFER_ENCODINGS:
        return None
    if encoding == "quoted-printable":
        return quopri.decodestring(
            payload.encode("ascii" if payload.isascii() else charset, "replace")
        )
    part.replace_header("Content-Transfer-Encoding", encoding)
    data = part.get_payload(decode=True)
    # On failure, the standard library returns the undecoded payload instead of raising.
    if encoding == "base64":
        failed = any(
            isinstance(defect, email.errors.InvalidBase64LengthDefect)
            for defect in part.defects
        )
    else:
        failed = data == payload.encode("raw-unicode-escape")
    if failed:
        raise ValueError(f"Broken {encoding}")
    return data


def _attachments(text: str) -> list[tuple]:
    try:
        _, *parts = email.message_from_string(text).walk()
    except Exception:
        return []
    attachment_parts = (
        part for part in parts if part.get_content_disposition() == "attachment"
    )
    return [
        (_get_file_name(part), part.get_content_type(), *_compute_size_and_hash(part))
        for part in attachment_parts
    ]


def _get_file_name(part: email.message.Message) -> str | None:
    try:
        name = part.get_filename()
    except (ValueError, TypeError):
        return None
    return name and _replace_lone_surrogates(name)


def _compute_size_and_hash(
    part: email.message.Message,
) -> tuple[int, str] | tuple[None, None]:
    if _is_container(part):
        return None, None
    try:
        data = _decode_transfer_encoding(part, "utf-8")
    except ValueError:
        return None, None
    data = part.get_payload().encode() if data is None else data
    return len(data), hashlib.sha256(data).hexdigest()


def _resolve_charset(name: str) -> str:
    try:
        "a".encode(name)
    except (LookupError, ValueError):
        return "utf-8"
    return name


def _replace_lone_surrogates(text: str) -> str:
    """Replace the lone surrogates that codecs such as UTF-7 can produce; Arrow rejects them."""
    return (
        text
        if text.isascii()
        else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    )


def _address_entries(header: str) -> list[tuple[str, str]]:
    try:
        entries = email.utils.getaddresses([header], strict=True)
    except RecursionError:
        return []
    return [(name, address.strip()) for name, address in entries if address.strip()]


def _unescaped_name(name: str) -> str:
    # A decoder that fails on malformed input is skipped, leaving the name unchanged.
    for decoder in (_decode_words, html.unescape):
        try:
            name = decoder(name)
        except Exception:
            continue
    return _replace_lone_surrogates(name)


def _decode_words(name: str) -> str:
    return (
        str(email.header.make_header(email.header.decode_header(name)))
        if "=?" in name
        else name
    )
