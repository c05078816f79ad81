"""The `warc` data source: parallel reads and writes of web archives, with filter pushdown on headers.

The reader packs files, and the splits indexed by the writer, into evenly sized partitions. Filters on
header columns are pushed down. Those on `record_type` prune whole splits during planning, and all are evaluated
as soon as a record's headers are parsed. A block is read only for a matching record, and only if the schema
includes `payload`, `http_status` or `http_headers`. Other blocks are skipped, including in gzip files whose
members declare their size, as those written by this module do.

The writer stages hidden files and renames them only on job commit, so a failed or retried task leaves no
visible records. Any string column that is not in `COLUMNS` maps to a header: `x_page_id` is X-Page-Id.
"""

from __future__ import annotations

import collections
import io
import itertools
import json
import operator
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailframe.llm.tasks import resolve_filesystem
from mailframe.llm.warc_records import (
    Record,
    format_record,
    format_response,
    compress_gzip_member,
    read_records,
)
from mailframe.sources.filesystem import Folder

HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
COLUMNS = dict.fromkeys(HEADERS, "string") | {
    "content_length": "long",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
    "file": "string",
}

_NON_PUSHDOWN_COLUMNS = {"headers", "http_headers", "payload"}
_PARTITION_BYTES = 128 << 20
_SPLIT_BYTES = 4 << 20
_MAX_FILE_BYTES = 1 << 30
_OPEN_COST_BYTES = 256 << 10
_BATCH_ROWS, _BATCH_BYTES = 4096, 4 << 20

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession, location: str, *columns: str, where: Column | str | None = None
) -> DataFrame:
    """Read records matching `where` from a file, or all .warc, .wet and .wat files under a folder, gzipped or not.

    `columns` must include any columns used by the filter, and defaults to all of `COLUMNS`. Missing headers are
    null, an empty folder yields no rows, and a corrupt file raises an error that includes its path.
    """
    register(spark)
    schema = ", ".join(
        f"`{column}` {COLUMNS.get(column, 'string')}" for column in columns or COLUMNS
    )
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("minPartitions", spark.sparkContext.defaultParallelism)
    )
    records = reader.load(Folder(spark, location).location).where(
        lit(True) if where is None else where
    )
    # Spark reuses one reader per load, so a filter pushed down by one query on this DataFrame would affect all others.
    # This nondeterministic predicate prevents later filters from being pushed down.
    return records.where(spark_partition_id() >= 0)


def write_warc(records: DataFrame, location: str, **options: object) -> None:
    """Append `records` to a folder. Requires record_type, record_id and date; a null payload is written as empty.

    A row with an `http_status` is written as an HTTP response with that status and its `http_headers`. Options are
    `compressionLevel` (0 for uncompressed files), `maxFileBytes`, and `splitBytes` (bytes between indexed offsets).
    """
    register(records.sparkSession)
    folder = Folder(records.sparkSession, location)
    folder.create()
    records.write.format("warc").options(**options).mode("append").save(folder.location)


def register(spark: SparkSession) -> None:
    """Make `format("warc")` available in a session."""
    if spark.conf.get("spark.mailframe.warc.registered", None) is None:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.dataSource.register(WarcDataSource)
        spark.conf.set("spark.mailframe.warc.registered", "true")


class WarcDataSource(datasource.DataSource):
    """A Spark data source that exposes web archives as a table with one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(map(" ".join, COLUMNS.items()))

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are only ever added to; use mode 'append'")
        return WarcWriter(schema, self.options)


class Split(NamedTuple):
    """A record-aligned byte range of one file, with the record types it contains if known."""

    path: str
    start: int
    end: int
    record_types: list[str] | None


@dataclass
class Splits(datasource.InputPartition, datasource.WriterCommitMessage):
    """The splits read or written by one task. Serves as both input partition and commit message."""

    splits: list[Split]


class WarcReader(datasource.DataSourceReader):
    """Plans partitions and reads them. The options are `maxPartitionBytes` and `minPartitions`."""

    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self._schema = to_arrow_schema(schema)
        self._options = options
        self._filters: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        pushed = [
            predicate
            for predicate in filters
            if _column(predicate) not in _NON_PUSHDOWN_COLUMNS
        ]
        self._filters = sorted(
            pushed, key=lambda predicate: _column(predicate) == "http_status"
        )
        return [predicate for predicate in filters if predicate not in pushed]

    def partitions(self) -> list[Splits]:
        splits = list(filter(self._may_match, _list_splits(self._options["path"])))
        costs = [max(split.end - split.start, _OPEN_COST_BYTES) for split in splits]
        bytes_per_partition = (
            sum(costs) // int(self._options.get("minPartitions", 1)) + 1
        )
        target_bytes = min(
            bytes_per_partition,
            int(self._options.get("maxPartitionBytes", _PARTITION_BYTES)),
        )
        splits_by_partition = collections.defaultdict(list)
        for split, cumulative_cost in zip(
            splits, itertools.accumulate(costs, initial=0)
        ):
            splits_by_partition[cumulative_cost // target_bytes].append(split)
        return list(map(Splits, splits_by_partition.values())) or [Splits([])]

    def read(self, partition: Splits) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in itertools.chain.from_iterable(map(self._rows, partition.splits)):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _may_match(self, split: Split) -> bool:
        type_filters = [
            predicate
            for predicate in self._filters
            if _column(predicate) == "record_type"
        ]
        types = split.record_types
        return types is None or any(
            all(_evaluate_filter(predicate, record_type) for predicate in type_filters)
            for record_type in types
        )

    def _rows(self, split: Split) -> Iterator[dict[str, Any]]:
        filesystem = resolve_filesystem(self._options["path"])[0]
        columns = self._schema.names
        with io.BufferedReader(
            filesystem.open_input_file(split.path), _OPEN_COST_BYTES
        ) as file:
            try:
                for record in read_records(file, split.start, split.end):
                    if all(
                        _evaluate_filter(
                            predicate,
                            _get_column_value(record, _column(predicate), split.path),
                        )
                        for predicate in self._filters
                    ):
                        yield {
                            column: _get_column_value(record, column, split.path)
                            for column in columns
                        }
            except (ValueError, OSError, zlib.error) as error:
                raise ValueError(f"Cannot read {split.path}: {error}") from error


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes each task's rows to separate files, then writes an index of their splits on commit."""

    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self._location = options["path"]
        self._level = int(options.get("compressionLevel", 4))
        self._file_bytes = int(options.get("maxFileBytes", _MAX_FILE_BYTES))
        self._split_bytes = int(options.get("splitBytes", _SPLIT_BYTES))
        self._headers = {
            name: _header(name)
            for name in schema.names
            if name in HEADERS or name not in COLUMNS
        }

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Splits:
        slices = (
            batch[start : start + 256]
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        rows = itertools.chain.from_iterable(
            batch_slice.to_pylist() for batch_slice in slices
        )
        return Splits(
            [
                split
                for first_row in rows
                for split in self._write_file(itertools.chain([first_row], rows))
            ]
        )

    def commit(self, messages: list[Splits]) -> None:
        filesystem, folder = resolve_filesystem(self._location)
        index = collections.defaultdict(list)
        for name, *split_info in (
            split for message in messages for split in message.splits
        ):
            index[name].append(split_info)
        with filesystem.open_output_stream(
            f"{folder}/_splits-{uuid.uuid4().hex}.json"
        ) as file:
            file.write(json.dumps(index).encode())
        for name in index:
            filesystem.move(f"{folder}/.{name}", f"{folder}/{name}")

    def abort(self, messages: list[Splits | None]) -> None:
        filesystem, folder = resolve_filesystem(self._location)
        for name in {
            split.path for message in messages if message for split in message.splits
        }:
            filesystem.delete_file(f"{folder}/.{name}")

    def _write_file(self, rows: Iterator[dict[str, Any]]) -> Iterator[Split]:
        """Write rows to one file until they are exhausted or it reaches its size limit, yielding its splits."""
        filesystem, folder = resolve_filesystem(self._location)
        name = f"part-{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}"
        start, end, types = 0, 0, set()
        with filesystem.open_output_stream(
            f"{folder}/.{name}", compression=None, buffer_size=1 << 20
        ) as file:
            for row in rows:
                record = self._record(row)
                end += file.write(
                    compress_gzip_member(record, self._level) if self._level else record
                )
                types.add(row["record_type"].strip())
                if end >= self._file_bytes:
                    break
                if end - start >= self._split_bytes:
                    yield Split(name, start, end, sorted(types))
                    start, types = end, set()
        if types:
            yield Split(name, start, end, sorted(types))

    def _record(self, row: dict[str, Any]) -> bytes:
        if missing := [
            column
            for column in ("record_type", "record_id", "date")
            if row.get(column) is None
        ]:
            raise ValueError(f"A record has no {' or '.join(missing)}")
        headers = {
            header: str(row[column])
            for column, header in self._headers.items()
            if row[column] is not None
        }
        mapped_headers = set(map(str.lower, self._headers.values()))
        headers |= {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in mapped_headers
        }
        block = row.get("payload") or b""
        if row.get("http_status") is not None:
            block = format_response(
                row["http_status"], dict(row.get("http_headers") or ()), block
            )
        return format_record(headers, block)


def _list_splits(location: str) -> Iterator[Split]:
    """Yield each archive's indexed splits, or else the whole file, as content alone cannot identify record boundaries."""
    filesystem, root = resolve_filesystem(location)
    if (root_info := filesystem.get_file_info(root)).is_file:
        yield Split(root, 0, root_info.size, None)
        return
    files = [
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if entry.is_file
    ]
    index = {}
    for index_file in (file for file in files if file.base_name.startswith("_splits-")):
        with filesystem.open_input_stream(index_file.path) as stream:
            folder = posixpath.dirname(index_file.path)
            index |= {
                f"{folder}/{name}": split_infos
                for name, split_infos in json.load(stream).items()
            }
    for file in sorted(files, key=operator.attrgetter("path")):
        if file.base_name[0] not in "._" and file.path.removesuffix(".gz").endswith(
            (".warc", ".wet", ".wat")
        ):
            splits = [
                Split(file.path, *split_info) for split_info in index.get(file.path, ())
            ]
            yield from (
                splits
                if splits and splits[-1].end == file.size
                else [Split(file.path, 0, file.size, None)]
            )


def _header(column: str) -> str:
    return HEADERS.get(column) or column.replace("_", "-").title()


def _get_column_value(record: Record, column: str, path: str) -> Any:
    match column:
        case "payload":
            return record.payload()
        case "http_status":
            return record.http_head()[0]
        case "http_headers":
            return record.http_head()[1]
        case "headers":
            return record.headers
        case "content_length":
            return int(record.headers["content-length"])
        case "file":
            return path
    return record.headers.get(_header(column).lower())


def _column(predicate: datasource.Filter) -> str:
    return (
        _column(predicate.child)
        if isinstance(predicate, datasource.Not)
        else predicate.attribute[0]
    )


def _evaluate_filter(predicate: datasource.Filter, value: Any) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    match predicate:
        case datasource.Not():
            child_result = _evaluate_filter(predicate.child, value)
            return None if child_result is None else not child_result
        case datasource.IsNull() | datasource.IsNotNull():
            return (value is None) == isinstance(predicate, datasource.IsNull)
        case datasource.EqualNullSafe():
            return value == predicate.value
        case _ if value is None or predicate.value is None:
            return None
        case datasource.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return _COMPARISONS[type(predicate)](value, predicate.value)
