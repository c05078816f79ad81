"""A small archive of edge cases. All names, addresses and corrupted messages are synthetic."""

from __future__ import annotations

import base64
import csv
import datetime
import hashlib
import io
import random

LARGE_ID_STEP = 2**40

NAMES = [
    "doe, jane",
    "Jo Doe",
    "Joanna Doe",
    "Joanne Doe",
    "CN=Joanna Doe Sales",
    "cn=Jo",
    "Jo Doe/O=Acme",
    "J",
    "42",
    "",
    "mary-jo o'neil",
    "Acme, Inc",
    "=?utf-8?q?ren=C3=A9e_roy?=",
    "=?x-none?q?abc?=",
    "Jo &lt;/o=Acme/cn=jo&gt;",
    "岚序",
    "Jo > Doe",
    "DOE, JO",
    " Jo\xa0 Doe ",
    "jo@a.example",
    "ΟΔΥΣΣΕΥΣ ος",
    "Roe, Sam </O=ACME/OU=NA/CN=SROE>",
]
TEXTS = [
    "",
    "ok",
    "Thanks.",
    "See the CONTRACT.\r\nPrice\nand cap",
    'a "final" subcontractor, \\share\\ \\"',
    " contract \n",
    "🙂" * 60 + " breach of Contract, settlement " + "é" * 200,
    "ДОГОВОР 100% c++ (draft)",
    "invoice invoice breach",
]
SUBJECTS = [
    "",
    "Invoice 7",
    "RE: Fwd:  invoice\r\n\t7",
    "re:",
    "Re : Plan",
    "fw:plan",
    "PLAN\xa0",
    "Contract",
    "NA",
]
DATES = [
    "Sun, 12 Mar 2023 02:30:00 +0000",
    "5 Nov 2023 01:30 PST",
    "1 Jan 69 00:00:00 -0000",
    "1 Jan 1601 00:00:00 +0100",
    "31 Dec 2022 23:59:59 -0800 (PST)",
    "soon",
    "30 Feb 2023 10:00:00 +0000",
]
PATTERNS = [
    "%contract%",
    "%CONTRACT%",
    "%contract%",
    "%price%cap%",
    "%\\share\\%",
    '%"final"%',
    "%договор%",
    "%100%%",
    "%c++%",
    "re:%",
    "ok",
    "thanks_",
    "%_ breach%",
    "%",
    "",
    "_",
    "%'; --${x}%",
    "%zzz%",
    None,
]


def tables(seed: int = 7, size: int = 240) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    domains = [
        {"domain_id": LARGE_ID_STEP * index - 1, "domain": name}
        for index, name in enumerate(["a.example", "b.example", "(none)"])
    ]
    persons = [
        {
            "person_id": index**3 * LARGE_ID_STEP - 5,
            "display_name": rng.choice([None, " ", "jo doe", *NAMES]),
            "email": (
                f"p.{chr(97 + index % 26)}{index // 26 or ''}@{'ab'[index % 2]}.example"
                if index != 3
                else "root"
            ),
        }
        for index in range(40)
    ]
    emails = [
        _random_email(rng, index, size, persons, domains) for index in range(size)
    ]
    recipients = _random_recipients(rng, emails, persons, domains)
    addresses = [person["email"] for person in persons[:12]] + [
        "New.One@C.example",
        "77@a.example",
        "x@",
        "é.ö@ü.example",
    ]
    raw_messages = [
        {
            "ord": index**2 * LARGE_ID_STEP - 9 * LARGE_ID_STEP,
            "mailbox": rng.choice([None, "jo", "Jo", "sam"]),
            "file": rng.choice([None, "a/1", 'b,"2"']),
            "message": _random_message(rng, addresses),
        }
        for index in range(size // 2)
    ]
    mentions = [
        {
            "seq": index**2 * 1000 - 2**63,
            "message_id": rng.choice([None, "<m0@x>", "<M1@x>", f"<m{index}@x>"]),
            "header_role": rng.choice(["from", "to", "cc", "bcc"]),
            "address": _hot(
                rng,
                [*addresses, None, " ", "\xa0P.A@A.example\n", "@b.example", "a@ b@c"],
            ),
            "raw_name": rng.choice([None, *NAMES]),
        }
        for index in range(size * 2)
    ]
    staged_recipients = [
        {
            column: rng.choice([value, value, value, value, None, edge_value])
            for (column, value), edge_value in zip(row.items(), edge_values)
        }
        for row in rng.choices(recipients[:12], k=size)
        for edge_values in [
            (
                rng.choice([1, emails[-1]["email_id"]]),
                1,
                rng.choice([-7, -1, LARGE_ID_STEP - 1]),
                rng.choice(["TO", "cc"]),
            )
        ]
    ]
    labels = [
        {
            "email_id": email["email_id"],
            "automatic": rng.choice([True, False, None]),
            "relevant": "ontract" in email["body"],
        }
        for email in rng.choices(emails, k=size)
    ]
    rows_by_table = {
        "persons": persons,
        "domains": domains,
        "emails": emails,
        "email_recipients": recipients,
        "raw_messages": raw_messages,
        "csv_exports": _random_exports(rng, addresses),
        "address_mentions": mentions + rng.choices(mentions, k=30),
        "staged_recipients": staged_recipients,
        "email_labels": labels,
        "search_terms": [
            {"term_id": LARGE_ID_STEP - index, "pattern": pattern}
            for index, pattern in enumerate(PATTERNS)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


def make_email_row(
    email_id: int,
    sent_utc: datetime.datetime | None = None,
    body: str = "",
    **overrides,
) -> dict:
    """Build a row of the emails table, using defaults for unspecified fields."""
    return {
        "email_id": email_id,
        "message_id": f"<m{email_id}@x>",
        "sent_utc": sent_utc,
        **{
            part: sent_utc and getattr(sent_utc, part)
            for part in ("year", "month", "day", "hour")
        },
        "subject": "",
        "body": body,
        "body_sha256": hashlib.sha256(body.encode()).hexdigest(),
        "in_reply_to": "",
        "msg_references": "",
        "is_auto": False,
        "is_internal": False,
        **overrides,
    }


def _hot(rng: random.Random, values: list):
    """Sample with skew: return the first value with probability 1/3, otherwise choose uniformly."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_email(
    rng: random.Random, index: int, size: int, persons: list[dict], domains: list[dict]
) -> dict:
    day = _hot(
        rng,
        [
            "2023-03-12",
            "2022-12-31",
            "2023-01-31",
            "2023-03-05",
            "2023-06-30",
            "2023-11-05",
            "1969-12-31",
        ],
    )
    seconds = rng.choice([0, 1800, 3600, 5401, 9000, 86_400, 86_401, 604_800, 604_801])
    sent_utc = datetime.datetime.fromisoformat(f"{day}T00:00Z") + datetime.timedelta(
        seconds=seconds
    )
    # The reply graph has a 3-cycle with a long chain attached, a 2-cycle, a self-loop and one high-fan-out parent.
    fixed_parents = {
        10: 12,
        50: 51,
        51: 50,
        52: 52,
        9: 45,
        **{child: child - 1 for child in range(11, 46)},
    }
    parent = fixed_parents.get(
        index, _hot(rng, [60, *[None] * size, *range(size + 30)])
    )
    return make_email_row(
        (index - 3) * LARGE_ID_STEP,
        sent_utc if rng.random() < 0.9 else None,
        rng.choice(TEXTS),
        message_id=f"<m{index}@x>",
        from_person_id=_hot(
            rng, [person["person_id"] for person in persons[:30]] + [None, 1]
        ),
        from_domain_id=_hot(
            rng, [domain["domain_id"] for domain in domains] + [None, 1]
        ),
        subject=rng.choice(SUBJECTS),
        in_reply_to=(
            rng.choice(["", "your note <>"])
            if parent is None
            else f"note <<m{parent}@x>> of today"
        ),
        msg_references=rng.choice(
            ["", "", "", "", "open> <gone@x>\r\n\t<gone@x>", f"<M{index // 2}@x>"]
        ),
        is_internal=rng.random() < 0.5,
    )


def _random_recipients(
    rng: random.Random, emails: list[dict], persons: list[dict], domains: list[dict]
) -> list[dict]:
    person_ids = [person["person_id"] for person in persons[1:36]] + [2]
    keys = {
        (email_id, _hot(rng, person_ids), rng.choice(["to", "to", "cc", "bcc"]))
        for email_id in [1, *(email["email_id"] for email in emails)]
        for _ in range(60 if rng.random() < 0.02 else rng.randrange(3))
    }
    domain_ids = [domain["domain_id"] for domain in domains] + [None, 1]
    return [
        {
            "email_id": email_id,
            "person_id": person_id,
            "domain_id": _hot(rng, domain_ids),
            "recipient_type": recipient_type,
        }
        for email_id, person_id, recipient_type in sorted(keys)
    ]


def _random_message(rng: random.Random, addresses: list[str]) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", "NA", "no headers here\n\nat all"])

    def random_address_list() -> str:
        templates = [
            '"{name}" <{address}>',
            "{address}",
            "<{address}>",
            "{address} (Jo Roe)",
            "team: {address};",
        ]
        entries = [
            _hot(rng, templates).format(
                name=rng.choice(NAMES), address=_hot(rng, addresses)
            )
            for _ in range(rng.randrange(1, 4))
        ]
        return ",\n\t".join(entries) + rng.choice([""] * 12 + [",", " (open"])

    text = rng.choice(TEXTS)
    encoded = base64.encodebytes(text.encode()).decode()
    headers = [
        f"message-ID: {_hot(rng, ['<m0@x>', ' ', *(f'<m{index * 9}@x> ' for index in range(60))])}",
        f"Date: {rng.choice(DATES)}",
        f"Subject: {rng.choice(SUBJECTS)}",
        f"X-From: {rng.choice(NAMES)}",
        *(
            f"{name}: {random_address_list()}"
            for name in ("From", "To", "TO", "Cc", "Bcc")
        ),
    ]
    content_header, body = rng.choice(
        [
            ("Content-Type: text/plain", text),
            ("Content-Transfer-Encoding: BASE64", encoded),
            (
                "Content-Type: multipart/mixed; boundary=b",
                f"--b\nContent-Type: text/html\nTo: inner@x\n\n{text}\n--b--\n",
            ),
        ]
    )
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join([*rng.sample(headers, 7), content_header, "", body])


def _random_exports(rng: random.Random, addresses: list[str]) -> list[dict]:
    exports = [
        {"file_name": "empty.csv", "has_header": True, "content": ""},
        {"file_name": "header.csv", "has_header": True, "content": "\nfile;message"},
    ]
    for index, name in enumerate(
        ["b.csv", "A.csv", "_hidden", "dir/a b+%41*.csv.gz", "é:1.csv"]
    ):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, delimiter=",\t;|,"[index], lineterminator=rng.choice(["\n", "\r\n"])
        )
        rows = [
            [f"f{row}", _random_message(rng, addresses), "third"][
                : rng.choice([1, 2, 2, 2, 3])
            ]
            for row in range(12)
        ]
        writer.writerows([["lone"], [], *rows])
        exports.append(
            {
                "file_name": name,
                "has_header": index % 2 == 0,
                "content": buffer.getvalue(),
            }
        )
    return exports
