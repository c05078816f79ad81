"""Row-by-row, standard-library reference implementation of the loading rules, used to verify the Spark jobs."""

from __future__ import annotations

import calendar
import csv
import datetime
import email
import email.header
import email.utils
import hashlib
import html
import io
import re
from collections import Counter
from dataclasses import dataclass, field

from mailframe.operators.messages import HEADER_COLUMNS
from mailframe.schema import Warehouse
from tests.support import assert_rows_equal, read_table

DIRECTORY_NAME_PATTERN = re.compile(
    r"(<\s*)?/?O=[^/>]+(/(OU|CN|GQ|DD)=[^/>]+)+>?", re.IGNORECASE
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def parse_csv_records(exports: list[dict]) -> list[dict]:
    csv.field_size_limit(2**30)
    records = []
    for export in sorted(exports, key=lambda export: export["file_name"]):
        unquoted = "".join(export["content"].split('"')[::2])
        delimiter = next((char for char in unquoted if char in ",\t;|"), ",")
        rows = filter(
            None,
            csv.reader(io.StringIO(export["content"], newline=""), delimiter=delimiter),
        )
        for record_no, row in enumerate(list(rows)[export["has_header"] :], 1):
            message = "".join(row[1:2]) or None
            records.append(
                {
                    "file_name": export["file_name"],
                    "record_no": record_no,
                    "ord": len(records) + 1,
                    "message": message,
                }
            )
    return records


def parse_date_header(header: str) -> datetime.datetime | None:
    try:
        seconds = calendar.timegm(
            email.utils.parsedate_to_datetime(header).utctimetuple()
        )
    except (ValueError, OverflowError):
        return None
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=seconds)


def extract_body(message: email.message.Message) -> str:
    parts = [part for part in message.walk() if not part.is_multipart()]
    if message.is_multipart():
        parts = [
            part for part in parts if part.get_content_disposition() != "attachment"
        ]
    for part in sorted(parts, key=lambda part: part.get_content_type() != "text/plain"):
        if not re.search(
            "base64|quoted|uue", part.get("Content-Transfer-Encoding", "").lower()
        ):
            return part.get_payload()
        try:
            return str(
                part.get_payload(decode=True),
                part.get_content_charset("utf-8"),
                "replace",
            )
        except LookupError:
            return str(part.get_payload(decode=True), "utf-8", "replace")
    return ""


def entries(header: str) -> list[tuple[str, str]]:
    return [
        (name, canonicalize_address(address))
        for name, address in email.utils.getaddresses([header])
        if canonicalize_address(address)
    ]


def canonicalize_address(address: str | None) -> str | None:
    return (address or "").strip().lower() or None


def domain(address: str | None) -> str | None:
    return canonicalize_address((address or "").partition("@")[2])


def _normalize_case(text: str) -> str:
    def capitalize_word(match: re.Match) -> str:
        if match[0].isupper() and match[0][2:]:
            return match[0]
        return re.sub(
            r"[^-']+",
            lambda segment: (
                segment[0].capitalize() if segment[0].isalpha() else segment[0]
            ),
            match[0],
        )

    return re.sub(r"\S+", capitalize_word, " ".join(text.split()))


def _require_min_letters(text: str) -> str | None:
    return text if len(list(filter(str.isalpha, text))) > 1 else None


def derive_name(address: str | None) -> str | None:
    local_part, at_sign, _ = (address or "").partition("@")
    return (
        _require_min_letters(
            _normalize_case(local_part.translate(str.maketrans("._-+", "    ")))
        )
        if at_sign
        else None
    )


def cleaned(raw_name: str | None, address: str | None) -> str | None:
    text = raw_name or ""
    try:
        text = str(email.header.make_header(email.header.decode_header(text)))
    except (LookupError, ValueError, email.errors.MessageError):
        pass
    text = re.sub(
        "<.*?>",
        "",
        DIRECTORY_NAME_PATTERN.sub("", html.unescape(text)),
        flags=re.DOTALL,
    )
    text = " ".join(text.split()).strip(" \"'()[]")
    name_parts = [part.strip() for part in text.partition(",")[::2]]
    if all(name_parts) and not re.search(
        "inc|ltd|dept|department|company", text.lower()
    ):
        text = " ".join(reversed(name_parts))
    text = _normalize_case(text)
    return (
        None
        if "@" in text
        else derive_name(address) if len(text) == 1 else _require_min_letters(text)
    )


def display_name(raw_name: str | None, address: str | None) -> str | None:
    return cleaned(raw_name, address) or derive_name(address)


def choose_best_name(current: str | None, candidate: str | None) -> str | None:
    if (
        candidate is None
        or re.search("[<>]", candidate)
        or DIRECTORY_NAME_PATTERN.search(candidate)
    ):
        return current
    keep_current = (
        current
        and len(current) >= len(candidate)
        and not re.search("/o=|cn=|[<>@]", current, re.IGNORECASE | re.ASCII)
    )
    return current if keep_current else candidate


def parse_raw_rows(raw_rows: list[dict]) -> list[dict]:
    """Parse each raw row with a non-empty message into all the fields the jobs derive, in arrival order."""
    return [
        _parse_raw_row(row)
        for row in sorted(raw_rows, key=lambda row: row["ord"])
        if row["message"]
    ]


def _parse_raw_row(row: dict) -> dict:
    message = email.message_from_string(row["message"])
    headers = {column: message.get(name, "") for column, name in HEADER_COLUMNS.items()}
    body = extract_body(message)
    sent_at = parse_date_header(headers["date_header"])
    header_id = headers["message_id"].strip()
    address_lists = {
        role: entries(headers[f"{role}_header"]) for role in ("from", "to", "cc", "bcc")
    }
    raw_name, sender = next(iter(address_lists["from"]), (None, None))
    x_from = "" if "@" in headers["x_from"] else headers["x_from"]
    return {
        **row,
        **headers,
        **{
            part: sent_at and getattr(sent_at, part)
            for part in ("year", "month", "day", "hour")
        },
        "header_id": header_id,
        "message_id": header_id or sha256(body),
        "id_from_body": not header_id,
        "body": body,
        "body_sha256": sha256(body),
        "sent": sent_at,
        "sent_utc": sent_at and f"{sent_at.isoformat()}Z",
        "lists": address_lists,
        "from_email": sender,
        "from_name": sender
        and (display_name(raw_name, sender) or cleaned(x_from, sender)),
        "from_domain": domain(sender),
    }


@dataclass
class ReferenceWarehouse:
    """An in-memory warehouse that stores each table as a dictionary indexed by natural key."""

    persons: dict = field(default_factory=dict)
    domains: dict = field(default_factory=dict)
    emails: dict = field(default_factory=dict)
    recipients: dict = field(default_factory=dict)

    def person_id(self, address: str | None, name: str | None) -> int | None:
        if not address:
            return None
        row = _get_or_create_row(self.persons, "email", address, "person_id")
        row["display_name"] = choose_best_name(row.get("display_name"), name)
        return row["person_id"]

    def domain_id(self, address: str | None) -> int | None:
        return (
            domain(address)
            and _get_or_create_row(
                self.domains, "domain", domain(address), "domain_id"
            )["domain_id"]
        )

    def load(self, raw_rows: list[dict]) -> ReferenceWarehouse:
        for parsed in parse_raw_rows(raw_rows):
            parsed["from_person_id"] = self.person_id(
                parsed["from_email"], parsed["from_name"]
            )
            parsed["from_domain_id"] = self.domain_id(parsed["from_email"])
            stored = _get_or_create_row(
                self.emails, "message_id", parsed["message_id"], "email_id"
            )
            stored.update(
                {"folder": None, "is_auto": False, "is_internal": False}
                | parsed
                | stored
            )
            for recipient_type in ("to", "cc", "bcc"):
                for raw_name, address in parsed["lists"][recipient_type]:
                    key = (
                        stored["email_id"],
                        self.person_id(address, display_name(raw_name, address)),
                        recipient_type,
                    )
                    self.recipients.setdefault(key, self.domain_id(address))
        return self

    def recipient_rows(self) -> list[dict]:
        columns = ("email_id", "person_id", "recipient_type", "domain_id")
        return [
            dict(zip(columns, (*key, domain_id)))
            for key, domain_id in self.recipients.items()
        ]

    def email_inventory(self) -> list[dict]:
        persons_by_id = {row["person_id"]: row for row in self.persons.values()}
        counts = Counter(
            (email_id, recipient_type)
            for email_id, _, recipient_type in self.recipients
        )
        return [
            {
                **row,
                **{
                    f"n_{recipient_type}": counts[row["email_id"], recipient_type]
                    for recipient_type in ("to", "cc", "bcc")
                },
                "n_recipients": sum(
                    counts[row["email_id"], recipient_type]
                    for recipient_type in ("to", "cc", "bcc")
                ),
                "from_email": persons_by_id.get(row["from_person_id"], {}).get("email"),
                "from_name": persons_by_id.get(row["from_person_id"], {}).get(
                    "display_name"
                ),
            }
            for row in self.emails.values()
        ]

    def assert_stored_as(self, warehouse: Warehouse) -> None:
        assert_rows_equal(warehouse.persons, self.persons.values())
        assert_rows_equal(warehouse.domains, self.domains.values())
        assert_rows_equal(
            warehouse.emails,
            [
                row | {"sent_utc": row.get("sent", row["sent_utc"])}
                for row in self.emails.values()
            ],
        )
        assert_rows_equal(warehouse.email_recipients, self.recipient_rows())


def read_reference_warehouse(folder: str) -> ReferenceWarehouse:
    return ReferenceWarehouse(
        {row["email"]: row for row in read_table(folder, "persons")},
        {row["domain"]: row for row in read_table(folder, "domains")},
        {
            row["message_id"]: row | {"sent": row["sent_utc"]}
            for row in read_table(folder, "emails")
        },
        {
            (row["email_id"], row["person_id"], row["recipient_type"]): row["domain_id"]
            for row in read_table(folder, "email_recipients")
        },
    )


def mentions(folder: str) -> list[dict]:
    """Return the address mentions, deduplicated and ordered by `seq`, with all the fields the jobs derive."""
    rows_by_seq = {row["seq"]: row for row in read_table(folder, "address_mentions")}
    return [
        {
            "seq": seq,
            "email": address,
            "cleaned": cleaned(row["raw_name"], address),
            "derived_name": derive_name(address),
            "display_name": display_name(row["raw_name"], address),
        }
        for seq, row in sorted(rows_by_seq.items())
        for address in [canonicalize_address(row["address"])]
    ]


def build_name_histories(mention_rows: list[dict]) -> list[dict]:
    histories = {}
    for mention in filter(lambda mention: mention["email"], mention_rows):
        initial_row = {
            "email": mention["email"],
            "display_name": None,
            "n_mentions": 0,
            "n_changes": 0,
        }
        row = histories.setdefault(mention["email"], initial_row)
        name = choose_best_name(row["display_name"], mention["display_name"])
        row["n_mentions"] += 1
        row["n_changes"] += name != row["display_name"]
        row["display_name"] = name
    return list(histories.values())


def _get_or_create_row(table: dict, key_column: str, key: str, id_column: str) -> dict:
    if key not in table:
        table[key] = {
            key_column: key,
            id_column: max((row[id_column] for row in table.values()), default=0) + 1,
        }
    return table[key]
