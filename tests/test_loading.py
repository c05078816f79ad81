"""Test that loads, merges and restarts produce the same tables and that failures are atomic. All data is synthetic."""

import csv
import json
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import col, lit

from mailframe import cli, loading
from mailframe.loading import LoadReport
from mailframe.operators import constraints
from mailframe.plans import loads, reports, searches
from mailframe.schema import SchemaMismatchError, Warehouse
from mailframe.sources.archive import Archive, write_warehouse
from mailframe.sources.snapshots import Snapshot
from mailframe.sources.warehouse_keys import has_current_key_tables
from tests import one_by_one
from tests.awkward_archive import make_email_row
from tests.support import (
    assert_rows_equal,
    read_table,
    collect_dicts,
    settings,
    collect_sorted_tuples,
    write_tables,
)

MAILBOX = [
    "Message-ID: <1@x>\nDate: Mon, 14 May 2001 16:39:00 -0700 (PDT)\nFrom: jane.doe@a.example\n"
    "To: Bob <BOB@b.example>, bob@b.example, cy@a.example\nCc: bob@b.example\nSubject: Contract draft\n\nhello",
    "Message-ID: <1@x>\nFrom: eve@c.example\nTo: dan@b.example\n\nother",
    'Date: 14 Jun 2001 09:00:00 +0000\nFrom: "doe, jane marie" <jane.doe@a.example>\nBcc: cy@a.example\n\nhello',
    "",
    "Message-ID: <5@x>\nDate: soon\nFrom: 77@a.example\nX-From: Roe, Sam\nTo: postmaster\n\nthe CONTRACT ends",
    "To: bob@b.example\n\nhello",
]


class SimulatedCrash(Exception):
    pass


def crash(*_):
    raise SimulatedCrash


def write_export(path, messages, header=True):
    with open(path, "w", newline="") as file:
        csv.writer(file, delimiter=";").writerows(
            [("file", "message")] * header + list(enumerate(messages))
        )
    return str(path)


def test_cli_end_to_end_on_small_mailbox(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "new" / "warehouse")
    cli.main(
        [
            "load",
            write_export(tmp_path / "old.csv", ["From: gone@z.example\n\nreplaced"]),
            warehouse_dir,
        ]
    )
    cli.main(
        [
            "load",
            write_export(tmp_path / "first.csv", MAILBOX[:2]),
            warehouse_dir,
            "--chunk-rows",
            "5",
        ]
    )
    cli.main(
        [
            "merge",
            write_export(tmp_path / "rest.csv", MAILBOX[2:], header=False),
            warehouse_dir,
            "--no-header",
        ]
    )
    load_reports = [
        LoadReport(**json.loads(line)) for line in capsys.readouterr().out.splitlines()
    ]
    assert load_reports == [
        LoadReport(1, 1, 1),
        LoadReport(2, 2, 1),
        LoadReport(4, 3, 2),
    ]
    cli.main(["compact", warehouse_dir])
    latest = Snapshot.latest(spark, warehouse_dir)
    unused_dirs = capsys.readouterr().out.splitlines()
    used_dirs = [
        f"{warehouse_dir}/{name}/{load}"
        for name in latest.tables
        for load in latest.loads(name)
    ]
    assert len(latest.tables) == len(used_dirs) == 2 * len(
        Warehouse._fields
    ) and has_current_key_tables(latest)
    assert sorted(used_dirs + unused_dirs) == sorted(
        map(str, tmp_path.glob("new/warehouse/*/load=*"))
    )

    archive = Archive(spark, warehouse_dir)
    assert collect_sorted_tuples(archive.persons) == [
        (1, "Jane Marie Doe", "jane.doe@a.example"),
        (2, "Bob", "bob@b.example"),
        (3, "Cy", "cy@a.example"),
        (4, "Eve", "eve@c.example"),
        (5, "Dan", "dan@b.example"),
        (6, "Sam Roe", "77@a.example"),
        (7, None, "postmaster"),
    ]
    assert collect_sorted_tuples(archive.domains) == [
        (1, "a.example"),
        (2, "b.example"),
        (3, "c.example"),
    ]
    assert collect_sorted_tuples(
        reports.emails_flat(spark, warehouse_dir).select(
            "email_id", "sent_utc", "to_emails", "cc_emails"
        )
    ) == [
        (
            1,
            "2001-05-14T23:39:00Z",
            "bob@b.example,cy@a.example,dan@b.example",
            "bob@b.example",
        ),
        (2, "2001-06-14T09:00:00Z", "bob@b.example", None),
        (3, None, "postmaster", None),
    ]
    assert [
        row.violations
        for row in constraints.check_constraints(archive.warehouse).collect()
    ] == [0] * 17
    assert [
        row.context for row in searches.keyword_search(spark, warehouse_dir).collect()
    ] == ["the CONTRACT ends", "hello"]

    cli.main(
        [
            "run",
            "top_senders",
            warehouse_dir,
            "--k",
            "1",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "top"))) == [
        ("Jane Marie Doe", 2)
    ]
    cli.main(
        [
            "sql",
            warehouse_dir,
            "SELECT from_name FROM emails_flat WHERE email_id = :id;",
            "--param",
            "id=3",
        ]
    )
    assert "Sam Roe" in capsys.readouterr().out


def test_chunked_load_resumes_after_partial_chunk_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    raw_df = Archive(spark, awkward_dir).raw_messages
    warehouse_dir = str(tmp_path)
    rows = sorted(read_table(awkward_dir, "raw_messages"), key=lambda row: row["ord"])
    original_write = Snapshot._write
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            Snapshot,
            "_write",
            lambda self, name, *args: (
                crash if self.version and name == "emails" else original_write
            )(self, name, *args),
        )
        loading.load_in_chunks(raw_df, warehouse_dir, 35)
    one_by_one.ReferenceWarehouse().load(rows[:35]).assert_stored_as(
        Archive(spark, warehouse_dir).warehouse
    )
    assert len(Snapshot.latest(spark, warehouse_dir).unused_folders()) == 3

    audited_counts = []
    final_report = loading.load_in_chunks(
        raw_df,
        warehouse_dir,
        50,
        audit=lambda _, report: audited_counts.append(report.rows_read),
    )
    expected = one_by_one.ReferenceWarehouse().load(rows)
    expected.assert_stored_as(Archive(spark, warehouse_dir).warehouse)
    assert audited_counts == [85, 120]
    assert final_report == LoadReport(
        120, len(one_by_one.parse_raw_rows(rows)), len(expected.emails)
    )
    assert loading.load_in_chunks(raw_df, warehouse_dir, audit=crash) == final_report


def test_different_export_triggers_full_reload(spark, tmp_path):
    for messages in (MAILBOX[:2], MAILBOX[2:]):
        rows = [
            {"ord": position, "message": message}
            for position, message in enumerate(messages)
        ]
        loading.load_in_chunks(spark.createDataFrame(rows), str(tmp_path))
    one_by_one.ReferenceWarehouse().load(rows).assert_stored_as(
        Archive(spark, str(tmp_path)).warehouse
    )


def test_modified_early_chunk_triggers_full_reload(spark, tmp_path):
    for first_message in MAILBOX[:2]:
        rows = [{"ord": 0, "message": first_message}, {"ord": 1, "message": MAILBOX[4]}]
        loading.load_in_chunks(
            spark.createDataFrame(pa.Table.from_pylist(rows)),
            str(tmp_path),
            chunk_rows=1,
        )
    one_by_one.ReferenceWarehouse().load(rows).assert_stored_as(
        Archive(spark, str(tmp_path)).warehouse
    )


def test_merge_into_branch_writes_only_changed_rows(spark, tmp_path):
    second_name_update = (
        "Message-ID: <1@x>\nFrom: Jane Marie Louise Doe <jane.doe@a.example>\n\n"
    )
    rows = [
        {"ord": position, "message": text}
        for position, text in enumerate([*MAILBOX[:3], second_name_update])
    ]
    raw_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    warehouse_dirs = [str(tmp_path / name) for name in "abc"]
    loading.build_warehouse(raw_df.filter("ord < 2"), warehouse_dirs[0])
    for step, expected_counts in enumerate([[1, 0, 1, 1], [1, 0, 0, 0]], 1):
        assert (
            not Archive(spark, warehouse_dirs[step - 1])
            .branch(warehouse_dirs[step])
            .loads("emails")
        )
        loading.merge_batch(raw_df.filter(f"ord = {step + 1}"), warehouse_dirs[step])
        assert (
            list(
                map(
                    Snapshot.latest(spark, warehouse_dirs[step]).rows_written,
                    Warehouse._fields,
                )
            )
            == expected_counts
        )
    one_by_one.ReferenceWarehouse().load(rows).assert_stored_as(
        Archive(spark, warehouse_dirs[2]).warehouse
    )


def test_distinct_bounces_without_message_ids_are_not_deduplicated(spark, tmp_path):
    bounce_template = "Content-Type: message/delivery-status\n\nFinal-Recipient: rfc822; {}@a.example\nStatus: 5.1.1\n"
    raw_df = spark.createDataFrame(
        pa.table(
            {
                "ord": [1, 2, 3],
                "message": [bounce_template.format(name) for name in "aba"],
            }
        )
    )
    assert loading.build_warehouse(raw_df, str(tmp_path)) == LoadReport(3, 3, 2)


def test_cli_requires_output_dir_for_write_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "export_search_hits", "warehouse"])
    assert "--output-dir" in capsys.readouterr().err


def test_purge_preserves_referential_integrity_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    removed_df = loads.purge_expired_mail(spark, sample_dir, str(tmp_path)).filter(
        "table_name = 'emails'"
    )
    removed_ids = {row.removed_id for row in removed_df.collect()}
    before = Archive(spark, sample_dir)
    after = Archive(spark, str(tmp_path))
    for name in ("emails", "email_recipients"):
        assert_rows_equal(
            after.read(name),
            [
                row
                for row in read_table(sample_dir, name)
                if row["email_id"] not in removed_ids
            ],
        )
    checks_before, checks_after = (
        collect_sorted_tuples(constraints.check_constraints(archive.warehouse))
        for archive in (before, after)
    )
    assert removed_ids and all(
        new[-1] <= old[-1] for old, new in zip(checks_before, checks_after, strict=True)
    )
    assert loads.purge_expired_mail(spark, str(tmp_path)).isEmpty()


def test_merging_statically_empty_batch_leaves_branch_unchanged(
    spark, awkward_dir, tmp_path
):
    source_dir = str(tmp_path / "source")
    branch_dir = str(tmp_path / "branch")
    write_warehouse(Archive(spark, awkward_dir).warehouse, source_dir)
    Archive(spark, source_dir).branch(branch_dir)
    assert (
        loading.merge_batch(
            Archive(spark, awkward_dir).raw_messages.filter("false"), branch_dir
        )
        == LoadReport()
    )
    one_by_one.read_reference_warehouse(awkward_dir).assert_stored_as(
        Archive(spark, branch_dir).warehouse
    )


def test_load_recovers_from_lost_shuffle_output(
    spark, awkward_dir, tmp_path, as_if_large
):
    spark_env = spark.sparkContext._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    with ThreadPoolExecutor() as pool:
        load_future = pool.submit(
            loading.build_warehouse,
            Archive(spark, awkward_dir).raw_messages,
            str(tmp_path),
        )
        # Spark aborts a stage after four consecutive failed attempts.
        for _ in range(3):
            while (
                not load_future.done() and len(status_tracker.getActiveStageIds()) < 2
            ):
                time.sleep(0.01)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            time.sleep(0.2)
    rows = read_table(awkward_dir, "raw_messages")
    expected = one_by_one.ReferenceWarehouse().load(rows)
    assert load_future.result() == LoadReport(
        len(rows), len(one_by_one.parse_raw_rows(rows)), len(expected.emails)
    )
    expected.assert_stored_as(Archive(spark, str(tmp_path)).warehouse)


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    source = Archive(spark, awkward_dir)
    warehouse_dir = str(tmp_path)
    source.branch(warehouse_dir)
    with pytest.raises(SimulatedCrash):
        loading.merge_batch(source.raw_messages, warehouse_dir, audit=crash)
    one_by_one.read_reference_warehouse(awkward_dir).assert_stored_as(
        Archive(spark, warehouse_dir).warehouse
    )

    assert loading.merge_batch(source.raw_messages, warehouse_dir).emails_added > 0
    row_counts = [table.count() for table in Archive(spark, warehouse_dir).warehouse]
    assert loading.merge_batch(source.raw_messages, warehouse_dir).emails_added == 0
    assert [
        table.count() for table in Archive(spark, warehouse_dir).warehouse
    ] == row_counts


def test_write_warehouse_overwrites_and_round_trips(
    spark, sample_dir, awkward_dir, tmp_path
):
    previous = write_warehouse(Archive(spark, sample_dir).warehouse, str(tmp_path))
    write_warehouse(Archive(spark, awkward_dir).warehouse, str(tmp_path))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        one_by_one.read_reference_warehouse(awkward_dir).assert_stored_as(
            Archive(spark, str(tmp_path)).warehouse
        )
    assert previous.emails.count() == len(
        read_table(sample_dir, "emails")
    ), "a reader keeps the state that it opened"


@pytest.mark.parametrize(
    "spoil",
    [
        lambda emails_df: emails_df.drop("folder"),
        lambda emails_df: emails_df.withColumn("extra", lit(1)),
        lambda emails_df: emails_df.withColumn(
            "sent_utc", col("sent_utc").cast("string")
        ),
    ],
)
def test_write_warehouse_rejects_schema_mismatch(spark, awkward_dir, tmp_path, spoil):
    tables = Archive(spark, awkward_dir).warehouse
    with pytest.raises(SchemaMismatchError):
        write_warehouse(tables._replace(emails=spoil(tables.emails)), str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_inserted_recipients_are_stored_once(spark, awkward_dir, tmp_path):
    validated_rows = collect_dicts(
        loads.insert_recipients(spark, awkward_dir, str(tmp_path))
    )
    inserted_rows = [row for row in validated_rows if row["outcome"] == "inserted"]
    warehouse = Archive(spark, str(tmp_path)).warehouse
    assert len({row["outcome"] for row in validated_rows}) == 8
    assert_rows_equal(
        warehouse.email_recipients,
        read_table(awkward_dir, "email_recipients") + inserted_rows,
    )
    invalid_rows = [
        row for row in validated_rows if row["outcome"] in constraints.INVALID_OUTCOMES
    ]
    assert_rows_equal(
        Snapshot.latest(spark, str(tmp_path)).read("quarantine"), invalid_rows
    )
    revalidated_df = constraints.validate_recipients(
        Archive(spark, awkward_dir).staged_recipients, warehouse
    )
    assert revalidated_df.filter("outcome = 'inserted'").count() == 0


def test_flag_internal_emails_updates_only_is_internal(spark, awkward_dir, tmp_path):
    flags = dict(
        collect_sorted_tuples(
            loads.flag_internal_emails(spark, awkward_dir, str(tmp_path)).select(
                "email_id", "is_internal"
            )
        )
    )
    expected = [
        row | {"is_internal": flags[row["email_id"]]}
        for row in read_table(awkward_dir, "emails")
    ]
    assert_rows_equal(Archive(spark, str(tmp_path)).emails, expected)


def test_sql_parameters_prevent_injection(spark, awkward_dir):
    injection_payload = "x' OR '1' = '1"
    assert (
        reports.run_sql(
            spark,
            awkward_dir,
            "SELECT * FROM persons WHERE email = :who",
            {"who": injection_payload},
        ).count()
        == 0
    )
    assert (
        reports.run_sql(
            spark,
            awkward_dir,
            "SELECT max(:text) FROM domains",
            {"text": injection_payload},
        ).first()[0]
        == injection_payload
    )


def test_run_sql_rejects_non_query_statements(spark, tmp_path):
    warehouse_dir = write_tables(tmp_path, {})
    with pytest.raises(ParseException):
        reports.run_sql(
            spark, warehouse_dir, "INSERT INTO domains VALUES (1, 'a.example')", {}
        )


def test_export_overwrites_previous_output_and_preserves_special_characters(
    spark, tmp_path
):
    special_values = [
        '"',
        '""',
        '\\"',
        "\\",
        "\r",
        "\r\n",
        "\n\n",
        " ",
        "\t",
        ",",
        "#",
        "\x00",
        "﻿",
        "￿",
        "null",
        '","',
    ]
    emails = [
        make_email_row(
            index, body=f"{value}contract{value}", subject=value if index % 2 else ""
        )
        for index, value in enumerate(sorted(special_values * 2))
    ]
    warehouse_dir = write_tables(
        tmp_path, {"emails": [*emails, make_email_row(-1, body="earlier")]}
    )
    assert (
        searches.export_search_hits(
            spark, warehouse_dir, str(tmp_path / "out"), "earlier"
        ).count()
        == 1
    )
    assert_rows_equal(
        searches.export_search_hits(spark, warehouse_dir, str(tmp_path / "out")).select(
            "email_id", "subject", "body"
        ),
        emails,
    )
