"""Read CSV mail exports whose second column contains a complete message.

Spark's multi-line CSV reader assigns each file to a single task, uses one delimiter for all files, and
rewrites or drops some characters inside quotes, which changes body hashes. An export is often a single
huge file, so this module reads it as splittable lines of text instead:

1. For files larger than one split, a first pass finds the splits that start inside a quoted field.
2. Each split assembles its own lines into records. Only records that span a boundary are shuffled.
3. One summary row per split determines each file's delimiter and each record's number.
"""

from __future__ import annotations

import itertools
import sys
import urllib.parse
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    format_string,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    sha2,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
)

from mailframe.functions.text import null_if_empty
from mailframe.operators.joins import join_dimension
from mailframe.operators.numbering import with_running_total
from mailframe.operators.sizing import compute_scan_split_bytes
from mailframe.session import overriding, register_pickle_by_value
from mailframe.sources.filesystem import Folder
from mailframe.sources.scratch import materialize

register_pickle_by_value(sys.modules[__name__])

# Candidates for delimiter detection; each file uses the first one that occurs outside quotes.
DELIMITERS = ",\t;|"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LINE_SCHEMA = "line string"
_FRAGMENT_SCHEMA = "path string, split long, run int, record long, continued boolean, text string, shape string"
# Sentinel delimiter for single-column files: it never occurs in a record outside quotes.
_NO_DELIMITER = "\n"
_QUOTED_TEXT_PATTERN = '(?>[^"]+|"")*+'


def read_messages(
    spark: SparkSession,
    path: str | list[str],
    header: bool | DataFrame = True,
    sep: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read one row per CSV record, with file_name, record_no (per file), ord (across all files) and message.

    `path` is a file, folder or glob, or a list of them; files are ordered by name. `header` is either one flag
    for all files or a file listing (stored_name, file_name, has_header), as returned by `build_export_listing`.
    Setting `sep` disables delimiter detection. The message is null if the second field is empty or missing.
    """
    if sep is not None and (len(sep) != 1 or sep in '"\r\n'):
        raise ValueError(
            f"A delimiter must be one character other than a quote or line end, not {sep!r}"
        )
    delimiters = "".join(f"\\x{{{ord(char):x}}}" for char in sep or DELIMITERS)
    # By default, Spark starts one file listing task per input path.
    with overriding(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        lines = spark.read.schema(_LINE_SCHEMA).text(path, lineSep="\n")
    split_bytes = split_bytes or compute_scan_split_bytes(lines)
    with overriding(spark, _fixed_split_settings(split_bytes)):
        fragments = materialize(
            _parse_record_fragments(lines, delimiters, split_bytes),
            partition_by="shape",
        )

    splits = _summarize_splits(fragments, header)
    numbered_fragments = join_dimension(
        fragments.drop("delimiter"), splits, ["path", "split"]
    )
    numbered_fragments = numbered_fragments.withColumns(
        {
            "record_no": col("records_before") + col("record"),
            "ord": col("ords_before") + col("record"),
        }
    ).filter(col("record_no") > 0)
    key_columns = ["file_name", "record_no", "ord"]
    reassembled = (
        numbered_fragments.filter(col("shape") == "cut")
        .groupBy(*key_columns, "delimiter")
        .agg(
            array_join(
                sort_array(collect_list(struct("split", "run", "text")))["text"], "\n"
            )
        )
    )
    records = (
        numbered_fragments.filter(col("shape") == "whole")
        .select(*key_columns, "delimiter", "text")
        .union(reassembled)
    )
    return records.select(
        *key_columns,
        _extract_second_field(col("text"), col("delimiter")).alias("message"),
    )


def build_export_listing(exports: DataFrame) -> DataFrame:
    """Build the file listing for `read_messages` from a table of exports (file_name, has_header, ...)."""
    return exports.select(
        _safe_file_name().alias("stored_name"), "file_name", "has_header"
    )


def unpack_exports(exports: DataFrame, folder: str) -> None:
    """Write each row of a table of exports (file_name, content) as a file in a shared folder."""
    target = Folder(exports.sparkSession, folder)
    target.create()
    uri = urllib.parse.quote(target.location, safe="/:@")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))
        for batch in batches:
            for name, content in zip(*batch.columns):
                # Readers skip names that start with '_', so they never see a partial file, even after a retry.
                temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{base_path}/{name}")
            yield batch.select(["stored_name"])

    files = exports.select(_safe_file_name().alias("stored_name"), "content")
    files.mapInArrow(write_files, "stored_name string").write.format("noop").mode(
        "append"
    ).save()


def _safe_file_name() -> Column:
    """Return `file_name`, or its hash if Hadoop might treat the name as a hidden, nested or compressed file."""
    is_safe = col("file_name").rlike(r"(?i)\A[a-z0-9][\w.-]{0,200}\.(csv|tsv|txt)\z")
    return when(is_safe, col("file_name")).otherwise(sha2("file_name", 256))


def _fixed_split_settings(split_bytes: int) -> dict[str, int]:
    """Return settings that make both passes split files at the same offsets, even if the executor count changes."""
    return {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // 64,
        "spark.sql.files.minPartitionNum": 1,
    }


def _parse_record_fragments(
    lines: DataFrame, delimiters: str, split_bytes: int
) -> DataFrame:
    """Parse each split into complete or partial records, each with its first unquoted delimiter."""
    line = col("line")
    # A quote is only special at the start of a field, so a literal one, as in 5" disk, doesn't break parsing.
    field_pattern = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{delimiters}]*+'
    unclosed_quote_pattern = (
        rf'\A(?:{field_pattern}[{delimiters}])*+"{_QUOTED_TEXT_PATTERN}\z'
    )
    has_quote = line.contains('"')
    flagged_lines = lines.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        col("_metadata.file_size").alias("file_size"),
        (has_quote & line.rlike(unclosed_quote_pattern)).alias("opens"),
        (~has_quote | concat(lit('"'), line).rlike(unclosed_quote_pattern)).alias(
            "stays_open"
        ),
        "line",
    )
    quoted_splits = _find_splits_starting_in_quotes(flagged_lines, split_bytes)
    fragments = flagged_lines.drop("file_size").mapInArrow(
        lambda batches: _assemble_records(batches, quoted_splits), _FRAGMENT_SCHEMA
    )
    requoted_text = concat(when(col("continued"), '"').otherwise(""), "text")
    delimiter = regexp_extract(requoted_text, rf"\A{field_pattern}([{delimiters}])", 1)
    return fragments.select(
        "path", "split", "run", "record", "text", delimiter.alias("delimiter"), "shape"
    )


def _find_splits_starting_in_quotes(
    flagged_lines: DataFrame, split_bytes: int
) -> frozenset[tuple[str, int]]:
    """Return the (path, offset) of each split that starts inside a quoted field: at most one per scan task."""
    transitions = flagged_lines.filter(
        (col("file_size") > split_bytes) & (col("opens") | ~col("stays_open"))
    )
    transitions = transitions.withColumn("position", monotonically_increasing_id())
    sorted_transitions = sort_array(
        collect_list(struct("position", "opens", "stays_open"))
    )

    def ends_in_quotes(starts_in_quotes: bool) -> Column:
        return aggregate(
            sorted_transitions,
            lit(starts_in_quotes),
            lambda acc, x: when(acc, x.stays_open).otherwise(x.opens),
        )

    end_states_df = transitions.groupBy("path", "file_size", "split").agg(
        ends_in_quotes(False), ends_in_quotes(True)
    )
    end_states = {
        (path, size, split): states
        for path, size, split, *states in end_states_df.collect()
    }
    quoted_splits = set()
    for path, size in {key[:2] for key in end_states}:
        in_quotes = False
        for split in range(0, size, split_bytes):
            if in_quotes:
                quoted_splits.add((path, split))
            in_quotes = end_states.get((path, size, split), (False, True))[in_quotes]
    return frozenset(quoted_splits)


def _assemble_records(
    batches: Iterator[pa.RecordBatch], quoted_splits: frozenset[tuple[str, int]]
) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into records, numbered from 1 in each split; 0 continues a record from an earlier split."""
    chunks = (chunk for batch in batches for chunk in _slice_batch_by_split(batch))
    for (path, split), group in itertools.groupby(
        chunks, lambda chunk: (chunk["path"][0], chunk["split"][0])
    ):
        in_quotes = (path.as_py(), split.as_py()) in quoted_splits
        last_record_no = 0
        for chunk_index, chunk in enumerate(group):
            in_quotes_after = _compute_quote_states(chunk, in_quotes)
            in_quotes_before = np.append(in_quotes, in_quotes_after[:-1])
            in_quotes = in_quotes_after[-1]
            is_blank = pc.is_in(chunk["line"], pa.array(["", "\r"])).to_numpy(
                zero_copy_only=False
            )
            keep_mask = in_quotes_before | ~is_blank
            if not keep_mask.any():
                continue
            in_quotes_before = in_quotes_before[keep_mask]
            in_quotes_after = in_quotes_after[keep_mask]
            offsets = np.union1d(
                np.flatnonzero(~in_quotes_before), [0, len(in_quotes_before)]
            )
            is_continuation = in_quotes_before[offsets[:-1]]
            is_incomplete = in_quotes_after[offsets[1:] - 1]
            record_numbers = last_record_no + np.cumsum(~is_continuation)
            last_record_no = record_numbers[-1]
            record_lines = pa.ListArray.from_arrays(
                offsets, chunk["line"].filter(keep_mask)
            )
            yield pa.record_batch(
                {
                    "path": pa.repeat(path, len(record_numbers)),
                    "split": pa.repeat(split, len(record_numbers)),
                    "run": np.full(len(record_numbers), chunk_index, np.int32),
                    "record": record_numbers,
                    "continued": is_continuation,
                    "text": pc.binary_join(record_lines, pa.scalar("\n", path.type)),
                    "shape": pc.if_else(
                        is_continuation | is_incomplete, "cut", "whole"
                    ).cast(path.type),
                }
            )


def _slice_batch_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slice a batch into contiguous chunks that each belong to one file and split."""
    path, split = batch["path"], batch["split"]
    is_boundary = pc.or_(
        pc.not_equal(path[1:], path[:-1]), pc.not_equal(split[1:], split[:-1])
    )
    offsets = np.union1d(
        np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1,
        [0, batch.num_rows],
    )
    return (
        batch.slice(start, end - start) for start, end in itertools.pairwise(offsets)
    )


def _compute_quote_states(chunk: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside a quoted field.

    Each line preserves, toggles or resets the quote state, so it is enough to count toggles since the last reset.
    """
    opens, stays_open = (
        np.append(starts_in_quotes, chunk[name].to_numpy(zero_copy_only=False))
        for name in ("opens", "stays_open")
    )
    toggle_counts = np.cumsum(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    return (opens[last_reset] ^ ((toggle_counts - toggle_counts[last_reset]) % 2 == 1))[
        1:
    ]


def _summarize_splits(fragments: DataFrame, header: bool | DataFrame) -> DataFrame:
    """Return one row per split with its file name, delimiter, and record offsets within the file and overall."""
    first_delimiter = min_by(
        "delimiter", when(col("delimiter") != "", struct("run", "record"))
    )
    splits = (
        fragments.groupBy("path", "split")
        .agg(F.max("record").alias("records"), first_delimiter.alias("delimiter"))
        .withColumn(
            "stored_name",
            url_decode(replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))),
        )
    )
    if isinstance(header, DataFrame):
        missing_entry_error = raise_error(
            concat(lit("The listing has no entry for "), "path")
        )
        splits = splits.join(header, "stored_name", "left").withColumn(
            "has_header", coalesce("has_header", missing_entry_error)
        )
    else:
        splits = splits.withColumns(
            {"file_name": col("stored_name"), "has_header": lit(header)}
        )

    cumulative_window = Window.partitionBy("path").orderBy("split")
    file_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_record_no = F.sum("records").over(cumulative_window) - col("has_header").cast(
        "int"
    )
    splits = splits.withColumns(
        {
            "delimiter": coalesce(
                first("delimiter", ignorenulls=True).over(file_window),
                lit(_NO_DELIMITER),
            ),
            "records_before": last_record_no - col("records"),
            "data_records": greatest(least("records", last_record_no), lit(0)),
        }
    )
    return with_running_total(
        splits, "last_ord", "data_records", ["file_name", "path", "split"]
    ).selectExpr(
        "path",
        "split",
        "file_name",
        "delimiter",
        "records_before",
        "last_ord - records AS ords_before",
    )


def _extract_second_field(record: Column, delimiter: Column) -> Column:
    """Extract the exact value of a record's second field, or null if it is empty or missing."""
    not_delimiter = r"[^\x{%1$x}\r]++|\r(?!\z)"
    first_field = rf'\A(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:{not_delimiter})*+\x{{%1$x}}'
    pattern = format_string(
        rf'{first_field}(?:"({_QUOTED_TEXT_PATTERN})"?+)?+((?:{not_delimiter})*+)',
        F.ascii(delimiter),
    )
    quoted, unquoted = (
        call_function("regexp_extract", record, pattern, lit(group)) for group in (1, 2)
    )
    return null_if_empty(concat(replace(quoted, lit('""'), lit('"')), unquoted))
