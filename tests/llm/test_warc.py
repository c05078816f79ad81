"""Tests for WARC round trips, format compliance and filter pushdown on record headers."""

import gzip
import io
import random
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from mailframe.llm import page_archives
from mailframe.llm.warc_records import format_record, compress_gzip_member, read_records
from mailframe.llm.warc_source import WarcReader, WarcWriter, read_warc, write_warc
from tests.llm.corpus import get_shuffled_columns
from tests.support import assert_rows_equal, settings, collect_sorted_tuples

SCHEMA = (
    StructType()
    .add("record_type", "string")
    .add("record_id", "string")
    .add("date", "string")
)
SCHEMA = SCHEMA.add("x_note", "string").add("payload", "binary")
ROWS = [
    {
        "record_type": "resource" if number < 90 else "metadata",
        "record_id": f"<urn:test:{number:03d}>",
        "date": "2024-01-01T00:00:00Z",
        "x_note": [None, "a", "b"][number % 3],
        "payload": random.Random(number).randbytes(5000),
    }
    for number in range(100)
]


def write_warc_rows(folder, **options):
    writer = WarcWriter(SCHEMA, {"path": str(folder), **options})
    writer.write(iter([pa.RecordBatch.from_pylist(ROWS[:7])]))
    writer.commit([writer.write(iter([pa.RecordBatch.from_pylist(ROWS)]))])


def read(folder, *filters, **options):
    reader = WarcReader(SCHEMA, {"path": str(folder), **options})
    assert not reader.pushFilters(list(filters))
    partitions = reader.partitions()
    return partitions, [
        row
        for part in partitions
        for batch in reader.read(part)
        for row in batch.to_pylist()
    ]


def read_payloads(content):
    return [
        record.payload()
        for record in read_records(io.BytesIO(content), 0, len(content))
    ]


def test_edge_case_pages_round_trip(spark, odd_docs, odd_rows, tmp_path, as_if_large):
    nested_record = "WARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = odd_docs.selectExpr(
        "*",
        "doc_id AS page_id",
        "text AS html",
        "IF(doc_id > 0, 'http://é/\r\nA: b', NULL) url",
    )
    page_archives.archive_pages(
        pages.replace("one", nested_record, "html"), str(tmp_path / "with space")
    )
    expected = [
        {
            "page_id": page_id,
            "url": "http://é/%0D%0AA: b" if (page_id or 0) > 0 else "about:blank",
            "html": nested_record if html == "one" else html or "",
        }
        for page_id, html in odd_rows
    ]
    assert_rows_equal(
        page_archives.restore_pages(spark, str(tmp_path / "with space")), expected
    )


def test_revisit_records_respect_min_size_and_output_is_standard_warc(spark, tmp_path):
    pages = spark.range(6, numPartitions=1).selectExpr(
        "id AS page_id", "'http://a/' url", "IF(id < 3, 'éé', 'abc') html"
    )
    page_archives.archive_pages(pages, str(tmp_path), min_revisit_bytes=4)
    inventory = page_archives.read_page_inventory(spark, str(tmp_path)).drop(
        "payload_digest"
    )
    assert collect_sorted_tuples(inventory) == [
        (0, 4, "response", None),
        *((page_id, 4, "revisit", 0) for page_id in (1, 2)),
        *((page_id, 3, "response", None) for page_id in (3, 4, 5)),
    ]
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        content.count(b"WARC/1.1\r\n") == 6
        and content.count("éé".encode()) == 1
        and content.endswith(b"\r\n\r\n")
    )
    assert (
        uuid.UUID(content.partition(b"WARC-Record-ID: <")[2][:45].decode()).version == 3
    )


def test_filter_pushdown_matches_spark_and_does_not_leak_between_queries(
    spark, tmp_path, capsys
):
    records = spark.createDataFrame(pa.Table.from_pylist(ROWS))
    write_warc(records, str(tmp_path))
    condition = "record_type = 'resource' AND x_note != 'a' AND record_id LIKE '<urn:test:0%' AND length(payload) > 9"
    filtered_df = read_warc(spark, str(tmp_path), *records.columns, where=condition)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        filtered_df.explain("formatted")
    assert "EqualTo(record_type,resource)" in capsys.readouterr().out
    assert filtered_df.filter("record_id = '<urn:test:002>'").count() == 1
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        records.filter(condition)
    )


@pytest.mark.parametrize("level", [0, 4])
def test_files_are_split_and_pruned_and_uncommitted_writes_are_ignored(tmp_path, level):
    write_warc_rows(
        tmp_path, compressionLevel=level, splitBytes=50_000, maxFileBytes=300_000
    )
    partitions, rows = read(tmp_path, minPartitions=5)
    assert len(partitions) == 5 and len(list(tmp_path.glob("part-*"))) == 2
    assert sorted(rows, key=lambda row: row["record_id"]) == ROWS
    partitions, rows = read(tmp_path, datasource.EqualTo(("record_type",), "metadata"))
    assert sum(len(part.splits) for part in partitions) <= 2 and rows == ROWS[90:]


@pytest.mark.parametrize(
    ("test", "notes"),
    [
        (datasource.IsNull(("x_note",)), {None}),
        (datasource.Not(datasource.EqualTo(("x_note",), "a")), {"b"}),
        (datasource.Not(datasource.EqualNullSafe(("x_note",), "a")), {None, "b"}),
        (datasource.In(("x_note",), ("a", None)), {"a"}),
        (datasource.Not(datasource.In(("x_note",), ("a", None))), set()),
        (datasource.GreaterThan(("x_note",), "a"), {"b"}),
    ],
)
def test_filters_follow_sql_null_semantics(tmp_path, test, notes):
    write_warc_rows(tmp_path)
    assert read(tmp_path, test)[1] == [row for row in ROWS if row["x_note"] in notes]


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    write_warc_rows(tmp_path)
    # Deliberately corrupt the first payload so that the read fails only if it is decompressed.
    (file,) = tmp_path.glob("part-*")
    content = file.read_bytes()
    file.write_bytes(content[:4000] + bytes(500) + content[4500:])
    assert len(read(tmp_path, datasource.IsNotNull(("x_note",)))[1]) == 66
    with pytest.raises(ValueError, match=file.name):
        read(tmp_path)


@pytest.mark.parametrize(
    "store",
    [
        b"".join,
        lambda records: b"".join(map(gzip.compress, records)),
        lambda records: gzip.compress(b"".join(records)),
        lambda records: b"".join(compress_gzip_member(record, 1) for record in records),
    ],
)
def test_reads_third_party_archives_and_rejects_truncated_ones(store):
    http_response = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    folded_header = (
        b"WARC/1.0\r\ncontent-type: application/http;\r\n msgtype=response\r\ncontent-length: %d\r\n\r\n"
        % len(http_response)
    )
    large_payload = random.Random(1).randbytes(100_000)
    content = store(
        [
            folded_header + http_response + b"\r\n\r\n",
            format_record({}, b""),
            format_record({}, large_payload),
        ]
    )
    assert read_payloads(content) == [b"abc", b"", large_payload]
    status_codes = [
        record.http_head()[0]
        for record in read_records(io.BytesIO(content), 0, len(content))
    ]
    assert status_codes == [404, None, None]
    with pytest.raises(ValueError, match="cut short"):
        read_payloads(content[:-100])


def test_archive_pages_avoids_shuffle_and_rejects_existing_output(
    spark, tmp_path, as_if_large, monkeypatch, capsys
):
    def assert_no_shuffle_and_write(records, location):
        assert get_shuffled_columns(records, capsys) == []
        write_warc(records, location)

    monkeypatch.setattr(page_archives, "write_warc", assert_no_shuffle_and_write)
    pages = spark.range(900).selectExpr(
        "id AS page_id", "'u' AS url", "IF(id % 3 = 0, 'hot', hex(id)) AS html"
    )
    page_archives.archive_pages(pages, str(tmp_path))
    with pytest.raises(FileExistsError):
        page_archives.archive_pages(pages, str(tmp_path))
    inventory = page_archives.read_page_inventory(spark, str(tmp_path)).select(
        "page_id", "refers_to"
    )
    assert collect_sorted_tuples(inventory) == [
        (page_id, None if page_id % 3 or not page_id else 0) for page_id in range(900)
    ]
