"""Tests that CSV messages are read unchanged and in order, regardless of split boundaries. All data is synthetic."""

import csv
import gzip
import io
import itertools
import random

import pytest

from mailframe.sources.csv_exports import read_messages
from tests import one_by_one
from tests.support import assert_rows_equal, settings


def collect_messages(spark, path, **options):
    return [
        row.message
        for row in read_messages(spark, str(path), **options).orderBy("ord").collect()
    ]


def random_export(rng, delimiter, quoting, line_endings):
    tokens = [
        '"',
        '""',
        ",",
        "\t",
        ";",
        "|",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "#",
        "é🙂",
        "\x00",
        "￿",
        "NA",
        "text",
    ]
    file_buffer = io.StringIO()
    csv.writer(file_buffer, delimiter=delimiter).writerow(["file", "message"])
    for _ in range(40):
        row_buffer = io.StringIO()
        fields = [
            "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 20, 200])))
            for _ in range(rng.randint(0, 3))
        ]
        csv.writer(row_buffer, delimiter=delimiter, quoting=quoting).writerow(fields)
        file_buffer.write(
            row_buffer.getvalue().removesuffix("\r\n") + rng.choice(line_endings)
        )
    return file_buffer.getvalue().removesuffix(rng.choice(["", line_endings[-1]]))


@pytest.mark.parametrize("split_bytes", [None, 701])
def test_random_exports_match_reference_parser(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes or 1)
    dialects = itertools.product(
        ",\t;|", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL], [["\n"], ["\n", "\r\n"]]
    )
    exports = [
        {
            "file_name": f"part {index}+%20.csv",
            "has_header": True,
            "content": random_export(rng, *dialect),
        }
        for index, dialect in enumerate(dialects)
    ]
    for export in exports:
        (tmp_path / export["file_name"]).write_bytes(export["content"].encode())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        assert_rows_equal(
            read_messages(spark, str(tmp_path), split_bytes=split_bytes),
            one_by_one.parse_csv_records(exports),
        )


def test_reads_message_spanning_multiple_splits(spark, tmp_path, as_if_large):
    long_message = 'a,"line"\r\n' * 200_000 + "x" * 1_000_000
    with open(tmp_path / "big.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [["1", "before"], ["2", long_message], ["3", "after"]]
        )
    assert collect_messages(spark, tmp_path, header=False, split_bytes=300_000) == [
        "before",
        long_message,
        "after",
    ]


def test_stray_quotes_are_treated_as_literal_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '5" disk,"one\ntwo"\nb,say ""hi""\nc,7"\nd,"closed" late\ne,"never closed\n'
    )
    assert collect_messages(spark, tmp_path, header=False) == [
        "one\ntwo",
        'say ""hi""',
        '7"',
        "closed late",
        "never closed",
    ]


def test_infers_delimiter_from_first_unquoted_separator(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"only, one"\n \n"x;\n,y"|a,b;c|d\n')
    assert collect_messages(spark, tmp_path, header=False, split_bytes=5) == [
        None,
        None,
        "a,b;c",
    ]


def test_single_column_file_returns_null_messages(spark, tmp_path):
    (tmp_path / "a.csv").write_text('one\n"two,\nlines"\n')
    assert collect_messages(spark, tmp_path, header=False) == [None, None]


def test_reads_gzip_file_with_bom_and_custom_delimiter(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress('﻿"a,\n1"^"x^\ny"\n'.encode() + b"b,2^z\n" * 50)
    )
    assert (
        collect_messages(spark, tmp_path, header=False, sep="^", split_bytes=16)
        == ["x^\ny"] + ["z"] * 50
    )


def test_restores_session_config(spark, tmp_path):
    (tmp_path / "a.csv").write_text("file,message\n")
    original_conf = spark.conf.getAll
    assert collect_messages(spark, tmp_path, split_bytes=4) == []
    assert spark.conf.getAll == original_conf


def test_raises_when_file_is_missing_from_listing(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,text\n")
    listing = spark.createDataFrame(
        [("b.csv", "b.csv", True)],
        "stored_name string, file_name string, has_header boolean",
    )
    with pytest.raises(Exception, match="no entry for .*a.csv"):
        collect_messages(spark, tmp_path, header=listing)


def test_rejects_multi_character_delimiter(spark, tmp_path):
    with pytest.raises(ValueError, match="one character"):
        read_messages(spark, str(tmp_path), sep="::")
