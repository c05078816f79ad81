"""Test header, body, date, address, name and pattern handling with explicit cases and fuzzing against plain Python.

All email data, including the corrupted text, is synthetic.
"""

import email.utils
import fnmatch
import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from mailframe.analytics.attachments import build_attachment_inventory
from mailframe.functions import addresses, names, patterns, utc
from mailframe.functions.text import strip, words
from mailframe.operators import mentions, messages
from tests import one_by_one
from tests.support import collect_sorted_tuples


@pytest.fixture
def check(spark):
    """Return a helper asserting that a transform maps each key of `cases`, passed in `input_col`, to its value."""

    def assert_cases(transform, cases, input_col="text"):
        input_df = spark.createDataFrame(
            pa.table({"given": list(cases), input_col: list(cases)})
        )
        result_df = (
            transform(input_df)
            if callable(transform)
            else input_df.select("given", transform)
        )
        actual = dict(
            zip(*(column.to_pylist() for column in result_df.toArrow().columns))
        )
        assert actual.keys() == cases.keys()
        assert [
            (given, actual[given], expected)
            for given, expected in cases.items()
            if actual[given] != expected
        ][:5] == []

    return assert_cases


def random_texts(tokens, count=20_000, longest=9):
    rng = random.Random(5)
    return {
        "".join(rng.choices(tokens, k=rng.randint(1, longest))) for _ in range(count)
    }


def make_column_parser(column):
    return lambda raw_df: messages.parse_all_fields(raw_df).select("given", column)


def sent_text(rows):
    return messages.normalize_dates(rows).select(
        "given", utc.format_iso_timestamp("sent_utc")
    )


def multipart(*parts):
    return (
        "Content-Type: multipart/mixed; boundary=b\n\n"
        + "".join(f"--b\n{part}\n" for part in parts)
        + "--b--\n"
    )


def test_parses_header_values(check):
    cases = {
        "SUBJECT:\t first \nSubject: second\n\n": "first ",
        "From me Mon Jan 1\r\nSubject: a\r\n\tb\r\nTo: x\r\n\r\n": "a\r\n\tb",
        "Subject:\n late start\n": "\n late start",
        "Subject: =?utf-8?q?raw?=": "=?utf-8?q?raw?=",
        "X-Subject: other\n Subject: folded\n\nSubject: in the body": "",
        "To: x\nnot a header\nSubject: too late\n": "",
        "Subject : spaced name\n": "",
        "To: x\rSubject: a\r b\rCc: y\r\rSubject: body": "a\r b",
        " indented\nFrom me\n Subject: folded\n: no name\nSubject: found\n": "found",
        "Subject: a b\x0bc\x85d\n": "a b\x0bc\x85d",
        "X: 1\n" * 50_000 + "Subject: " + "a\n " * 50_000 + "\n\n": "a\n " * 50_000,
    }
    check(make_column_parser("subject"), cases, "message")


def test_extracts_bodies(check):
    html = "Content-Type: text/html\n\n<p>hi</p>"
    attachment = "Content-Disposition: ATTACHMENT\n\nfile"
    qp_headers = "Content-Transfer-Encoding: Quoted-Printable\nContent-Type: text/plain; charset="
    cases = {
        "no headers\n\nhere": "no headers\n\nhere",
        " \n": "",
        "To: x": "",
        "To: x\nstraight on": "straight on",
        "To: 🙂\r\n\r\n\r\n café \r\n": "\r\n café \r\n",
        html: "<p>hi</p>",
        attachment: "file",
        multipart(html, "\nplain €"): "plain €",
        multipart(attachment, html): "<p>hi</p>",
        multipart(attachment): "",
        multipart(
            html,
            "Content-Type: message/rfc822\nContent-Disposition: attachment\n\nTo: x\n\ninner",
        ): "inner",
        f"{qp_headers}iso-8859-1\n\ncaf=E9": "café",
        f"{qp_headers}x-none\n\ncaf=C3=A9=FF": "café�",
        f"{qp_headers}hex\n\nab": "ab",
        f"{qp_headers}utf-8\n\n€ =\n=3D": "€ =",
        f"{qp_headers}utf-7\n\n+2AA-": "�",
        "To: x\nFrom me to you\r\n\nrest": "From me to you\r\nrest",
        "From me\n\nrest": "rest",
        "\n\nrest": "\nrest",
        "Subject: a\rContent-Transfer-Encoding: base64\n\naGk=": "hi",
        "Content-Transfer-Encoding: base64\n\naGVsb": "",
        "Content-Transfer-Encoding: x-uuencode\n\nno first line": "",
        "Content-Type: multipart/mixed; boundary=b\n\njust a preamble": "",
        multipart(
            "Content-Type: multipart/mixed; boundary=c\n\npreamble", html
        ): "<p>hi</p>",
        "Content-Transfer-Encoding: base64 \n\naGk=": "hi",
        'Content-Transfer-Encoding: x-uuencode\n\nbegin 644 a\n":&D`\n`\nend\n': "hi",
        "Content-Type: message/rfc822\n\n" * 5000 + "too deep": "",
    }
    check(make_column_parser("body"), cases, "message")


@pytest.mark.parametrize(
    "kind",
    [
        "message/delivery-status",
        "Message/Disposition-Notification",
        'message/partial; id="x"; number=1',
        "message/external-body; access-type=URL",
        "message/feedback-report",
        "message/global",
        "message/rfc822-headers",
        "text/rfc822-headers",
        "application/json",
    ],
)
def test_single_part_content_types_return_full_body(check, kind):
    header = f"Content-Type: {kind}\n"
    report = (
        "Reporting-MTA: dns; é.example\n\nAction: failed\r\n Status: 5.1.1\n\nrest\n"
    )
    cases = {
        f"{header}\n{report}": report,
        f"{header}\n\n{report}": f"\n{report}",
        header: "",
        f"{header}Content-Transfer-Encoding: base64\n\nQTogYgoKYw==": "A: b\n\nc",
        f"{header}Content-Transfer-Encoding: quoted-printable\n\nA: =C3=A9\n\nb=\nc": "A: é\n\nbc",
        multipart(f"{header}\n{report}"): report,
        multipart(
            "Content-Type: text/html\n\n<p>hi</p>", f"{header}\n{report}"
        ): "<p>hi</p>",
        multipart(f"{header}\n{report}", "\nplain"): "plain",
        f"Content-Type: message/rfc822\n\n{header}\n{report}": report,
    }
    check(make_column_parser("body"), cases, "message")


def test_random_message_parsing_matches_stdlib(check):
    tokens = [
        "Subject:",
        "subject: ",
        "To:",
        "X-y:",
        "a",
        " ",
        "\t",
        "\n",
        "\n",
        "\r\n",
        "é",
        "b c:",
        "\r",
        "From ",
        ":",
    ]
    texts = {f"Cc: x\n{text}" for text in random_texts(tokens, longest=12)}
    expected = {text: email.message_from_string(text) for text in texts}
    cases = {
        text: [message.get("Subject", ""), message.get_payload()]
        for text, message in expected.items()
    }
    check(make_column_parser(array("subject", "body")), cases, "message")


def test_attachments_are_listed_depth_first_and_counted_by_content(spark):
    disposition_header = "Content-Disposition: Attachment"
    base64_header = "Content-Transfer-Encoding: base64"
    csv_part = f'{disposition_header}\nContent-Type: Text/CSV; name="a b.csv"\n\nhi'
    nested_part = f"{disposition_header}\nContent-Type: message/rfc822\n\n{disposition_header}; filename*=utf-8''%C3%A9\n{base64_header}\n\naGk="
    first_message = "Message-ID: <1>\n" + multipart(
        "\nbody", nested_part, f"{disposition_header}\n{base64_header}\n\naGVsb"
    )
    texts = [
        first_message,
        *["Message-ID: <2>\n" + multipart(csv_part)] * 2,
        csv_part,
        None,
    ]
    raw_df = spark.createDataFrame(pa.table({"ord": range(5), "message": texts}))
    content_stats = (2, one_by_one.sha256("hi"), 2)
    assert collect_sorted_tuples(
        build_attachment_inventory(messages.parse_all_fields(raw_df))
    ) == [
        (0, 1, None, "message/rfc822", None, None, None),
        (0, 2, "é", "text/plain", *content_stats),
        (0, 3, None, "text/plain", None, None, None),
        (1, 1, "a b.csv", "text/csv", *content_stats),
        (2, 1, "a b.csv", "text/csv", *content_stats),
    ]


def test_normalizes_dates_to_utc(check):
    cases = {
        "Mon, 14 May 2001 16:39:00 -0700 (PDT)": "2001-05-14T23:39:00Z",
        "31 Dec 2000 20:00:00 -0830": "2001-01-01T04:30:00Z",
        "31 Dec 2000 20:00:00 +0100(CET)": "2000-12-31T19:00:00Z",
        "3 Jul 2001 00:00 pst": "2001-07-03T08:00:00Z",
        "3 Jul 2001 00:00 +2359": "2001-07-02T00:01:00Z",
        "14 May 2001\r\n 16:39:00 CEST": "2001-05-14T16:39:00Z",
        "14 May 0001 16:39:00 -0000": "2001-05-14T16:39:00Z",
        "14 May 68 16:39:00": "2068-05-14T16:39:00Z",
        "14 May 69 16:39:00 GMT": "1969-05-14T16:39:00Z",
        "14 May 102 16:39:00": "0102-05-14T16:39:00Z",
        "Tuesday, 07-Mar-23 09:05:00 EST": "2023-03-07T14:05:00Z",
        "Tue Mar  7 09:05:00 EST 2023": "2023-03-07T14:05:00Z",
        "12 Mar 2023 02:30:00": "2023-03-12T02:30:00Z",
        **dict.fromkeys(
            [
                "",
                "soon",
                "2001-05-14T16:39:00Z",
                "7 Mar 2023",
                "30 Feb 2001 00:00:00",
                "3 Feb 2001 23:59:60",
            ]
        ),
        **dict.fromkeys(
            [
                "3 Feb 2001 24:00",
                "3 Feb 2001 1:00 +2400",
                "31 Dec 9999 23:00 -0500",
                "1 Jan 12345 1:00",
            ]
        ),
        f"3 Feb 2001 1:00 +{'9' * 400}": None,
    }
    check(sent_text, cases, "date_header")


def test_date_format_parsing_matches_stdlib(check):
    date_variants = itertools.product(
        ["", "Fri, ", "fri,", "Sun ", "Someday,  "],
        [
            "1 jan 1970",
            "29 Feb 2023",
            "29 FEB 00",
            "31 December 099",
            "Sep 9, 2021",
            "00 May 2020",
            "10 Oct 1582",
            "5 Mai 2020",
        ],
        [" 9:05", " 23:59:59", " 00:60:00", " 7.08.09", " 12"],
        [
            "",
            " Z",
            " UT",
            " adt",
            " +0545 (X)",
            " -0099",
            " -2400",
            " 0100",
            " +05:30",
            " GMT+1",
            " (PST)",
            " -7",
        ],
    )
    cases = {
        text: one_by_one.parse_date_header(text) for text in map("".join, date_variants)
    }
    check(
        sent_text,
        {
            text: sent_utc and f"{sent_utc.isoformat()}Z"
            for text, sent_utc in cases.items()
        },
        "date_header",
    )


def address_pairs(rows):
    parsed_addresses = addresses.parse_address_list(col("text"))
    return rows.select(
        "given",
        F.transform(
            parsed_addresses, lambda entry: array(entry["raw_name"], entry["address"])
        ),
    )


def test_parses_address_lists(check):
    many_addresses = [f"p{i}@x" for i in range(30_000)]
    cases = {
        '"Doe, Jo" <J@x>,\r\n\tb@x (Bo), Cy Roe <c@x>, <d>': [
            ["Doe, Jo", "J@x"],
            ["Bo", "b@x"],
            ["Cy Roe", "c@x"],
            ["", "d"],
        ],
        "Doe, Jo <j@x>": [["", "Doe"], ["Jo", "j@x"]],
        r'"Jo \"J\" Doe" <j@x>': [['Jo "J" Doe', "j@x"]],
        "team: a@x, a@x;": [["", "a@x"], ["", "a@x"]],
        ", ".join(many_addresses): [["", address] for address in many_addresses],
        **dict.fromkeys(
            [
                "",
                " ",
                "<>",
                "undisclosed-recipients:;",
                "a@x,",
                "a@x (oops",
                "a@x (b, c)",
            ],
            [],
        ),
        "(" * 5000 + ")" * 5000: [],
    }
    check(address_pairs, cases)


def test_random_address_list_parsing_matches_stdlib(check):
    clean_tokens = [
        "a@x.y",
        "Jo <b@x>",
        '"D, J" <c@x>',
        "d@x (J o)",
        "<e>",
        "f",
        ", ",
        ", ",
        ",\n\t",
        " ",
    ]
    noisy_tokens = [
        *clean_tokens,
        *'"()<>@,:;.[]\\ \t\n',
        "\r\n",
        "é",
        "\xa0",
        '""',
        "()",
    ]
    cases = {
        text: [
            [name, address.strip()]
            for name, address in email.utils.getaddresses([text])
            if address.strip()
        ]
        for text in random_texts(clean_tokens, longest=6)
        | random_texts(noisy_tokens, 80_000, longest=5)
    }
    check(address_pairs, cases)


def test_cleans_display_names(check):
    cases = {
        "doe, jane": "Jane Doe",
        "DOE, JO": "Jo DOE",
        "mary-jo o'neil": "Mary-Jo O'Neil",
        "McDonald": "Mcdonald",
        "jane q. doe": "Jane q. Doe",
        "Doe, Jane </O=ORG/OU=NA/CN=JDOE>": "Jane Doe",
        "Jane Doe &lt;/o=org/cn=jdoe&gt;": "Jane Doe",
        "=?utf-8?q?ren=C3=A9e_roy?=": "Renée Roy",
        "=?utf-8?b?/w==?=": "=?utf-8?b?/w==?=",
        "Acme, Inc": "Acme, Inc",
        "doe, vincent": "doe, Vincent",
        "doe, jane, jr": "jane, Jr Doe",
        "[jane\xa0 doe (sales)]": "Jane Doe (sales",
        "J": "from the address",
        **dict.fromkeys([None, "", "42", "@", "jane@a.example", "/O=ORG/CN=JDOE Jane"]),
    }
    check(names.clean_display_name(col("text"), lit("from the address")), cases)


def test_random_name_cleaning_matches_reference(check):
    tokens = [
        *"aB,  -'\"(]<>@.1\n\xa0\x1f",
        "jo",
        "DOE",
        "é",
        "ß",
        "ΟΣ",
        "ǆ",
        "岚",
        "🙂",
        "Inc",
        "/O=x",
        "/cn=y",
        "O=",
        "&amp;",
        "&lt;",
        "=?utf-8?q?a_b?=",
    ]
    cases = {
        text: one_by_one.cleaned(text, "sam.roe@x")
        for text in random_texts(tokens, 60_000, longest=7)
    }
    check(names.clean_display_name(col("text"), lit("Sam Roe")), cases)


def test_names_and_domains_from_random_addresses_match_reference(check):
    def derive_address_fields(rows):
        with_domains_df = mentions.extract_domains(
            mentions.canonicalize_addresses(rows)
        )
        return with_domains_df.select(
            "given", array("email", "domain", names.derived_name("email"))
        )

    canonical_by_text = {
        text: one_by_one.canonicalize_address(text)
        for text in random_texts([*"aB._-+'2@@ \n\xa0", "jo", "É", "岚", "İ"])
    }
    check(
        derive_address_fields,
        {
            text: [address, one_by_one.domain(address), one_by_one.derive_name(address)]
            for text, address in canonical_by_text.items()
        },
        "address",
    )


def test_x_from_is_last_fallback_for_sender_name(check):
    def resolve_sender_name(raw_df):
        return mentions.resolve_senders(messages.parse_messages(raw_df)).select(
            "given", "from_name"
        )

    cases = {
        "From: Jo Doe <sam@x>, Al Roe <al@x>\nX-From: Kim Lee\n": "Jo Doe",
        "From: sam@x\nX-From: Kim Lee\n": "Sam",
        "From: 77@x\nX-From: lee, kim\n": "Kim Lee",
        "From: 77@x\nX-From: Kim Lee <kim@x>\n": None,
        "From: sam@x,\nX-From: Kim Lee\n": None,
    }
    check(resolve_sender_name, cases, "message")


def test_strip_handles_all_unicode_whitespace(check):
    characters = [chr(code_point) for code_point in range(0x3100)] + ["﻿"]
    check(
        strip("text"),
        {
            text: text.strip()
            for char in characters
            for text in (char, f"{char}{char}a{char}b{char}{char}")
        },
    )


def test_tokenizes_into_lowercase_words(check):
    check(
        words("text", lit("End")),
        {
            "": ["end"],
            "Don't pay 3Éuros_now": ["don", "t", "pay", "éuros", "now", "end"],
        },
    )


def test_like_pattern_matching_agrees_with_fnmatch(check):
    like_patterns = sorted(random_texts([*"%%_ab\\.'", "🙂"], 400, longest=5)) + [""]
    glob_by_pattern = {
        pattern: pattern.replace("%", "*").replace("_", "?")
        for pattern in like_patterns
    }
    cases = {
        text: [
            pattern
            for pattern in like_patterns
            if fnmatch.fnmatchcase(text, glob_by_pattern[pattern])
        ]
        for text in random_texts([*"aab\\.'\n%", "🙂"], 400, longest=5) | {""}
    }
    check(patterns.matching_patterns("text", like_patterns), cases)


def test_multi_wildcard_pattern_avoids_catastrophic_backtracking(check):
    check(
        patterns.matching_patterns("text", ["%a%a%a%a%b%c%", "%a%a%b"]),
        {"c" + "a" * 1_000_000 + "b": ["%a%a%b"]},
    )


def test_context_returns_snippet_around_first_match(check):
    cases = {"": "", "x" * 200: "x" * 160, "a CONTRACT": "a CONTRACT"}
    for filler in ("x", "🙂", "İ"):
        cases[filler * 300 + "Contract" + "y" * 300] = (
            filler * 40 + "Contract" + "y" * 112
        )
    check(patterns.context(col("text"), "%contract%"), cases)
