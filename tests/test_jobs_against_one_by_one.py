"""Compare the parsing and loading jobs with a row-by-row reference implementation."""

from collections import Counter, defaultdict

import pytest

from mailframe.plans import audits, loads, parsing, reports, streams
from mailframe.sources.archive import Archive
from tests import one_by_one
from tests.support import assert_rows_equal, read_table


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def raw(data_dir):
    return read_table(data_dir, "raw_messages")


@pytest.fixture
def copies(raw):
    return one_by_one.parse_raw_rows(raw)


@pytest.fixture
def messages(copies):
    """Deduplicate by message ID, keeping the first copy and adding counts aggregated over all copies."""
    copies_by_message_id = defaultdict(list)
    for copy in copies:
        copies_by_message_id[copy["message_id"]].append(copy)
    distinct_count_fields = {
        "n_bodies": "body",
        "n_senders": "from_email",
        "n_dates": "sent",
    }
    return [
        {
            **group[0],
            **{
                name: len({copy[field] for copy in group})
                for name, field in distinct_count_fields.items()
            },
            "email_id": email_id,
            "first_ord": group[0]["ord"],
            "copies": len(group),
        }
        for email_id, group in enumerate(copies_by_message_id.values(), 1)
    ]


def test_parse_messages(spark, data_dir, copies):
    assert_rows_equal(
        parsing.parse_messages(spark, data_dir),
        [row | {"message_id": row["header_id"]} for row in copies],
    )


@pytest.mark.parametrize(
    "job",
    [
        parsing.extract_bodies,
        parsing.normalize_dates,
        parsing.fingerprint_messages,
        parsing.resolve_senders,
    ],
)
def test_one_row_per_copy(spark, data_dir, copies, job):
    assert_rows_equal(job(spark, data_dir), copies)


def test_explode_addresses(spark, data_dir, copies):
    expected = [
        {
            "ord": copy["ord"],
            "header_role": role,
            "pos": pos,
            "email": address,
            "raw_name": name,
        }
        for copy in copies
        for role, addresses in copy["lists"].items()
        for pos, (name, address) in enumerate(addresses, 1)
    ]
    assert_rows_equal(parsing.explode_addresses(spark, data_dir), expected)


def test_derive_and_clean_display_names(spark, data_dir):
    mentions = one_by_one.mentions(data_dir)
    assert_rows_equal(parsing.derive_names(spark, data_dir), mentions)
    assert_rows_equal(
        parsing.clean_display_names(spark, data_dir),
        [row | {"display_name": row["cleaned"]} for row in mentions],
    )


def test_read_messages(spark, data_dir):
    assert_rows_equal(
        parsing.read_messages(spark, data_dir),
        one_by_one.parse_csv_records(read_table(data_dir, "csv_exports")),
    )


def test_stream_csv_folder(spark, data_dir):
    expected = [
        row
        | {
            "message_sha256": one_by_one.sha256(row["message"]),
            "n_chars": len(row["message"]),
        }
        for row in one_by_one.parse_csv_records(read_table(data_dir, "csv_exports"))
        if row["message"]
    ]
    assert_rows_equal(streams.stream_csv_folder(spark, data_dir), expected)


def test_load_archive(spark, data_dir, tmp_path):
    expected = one_by_one.ReferenceWarehouse().load(
        one_by_one.parse_csv_records(read_table(data_dir, "csv_exports"))
    )
    assert_rows_equal(
        loads.load_archive(spark, data_dir, str(tmp_path)), expected.email_inventory()
    )
    expected.assert_stored_as(Archive(spark, str(tmp_path)).warehouse)


def test_build_warehouse(spark, data_dir, raw, copies, tmp_path):
    expected = one_by_one.ReferenceWarehouse().load(raw)
    expected_report = {
        "rows_read": len(raw),
        "rows_parsed": len(copies),
        "emails_stored": len(expected.emails),
        "persons": len(expected.persons),
        "named_persons": sum(
            row["display_name"] is not None for row in expected.persons.values()
        ),
        "domains": len(expected.domains),
        "recipients": len(expected.recipients),
    }
    assert_rows_equal(
        loads.build_warehouse(spark, data_dir, str(tmp_path)), [expected_report]
    )
    expected.assert_stored_as(Archive(spark, str(tmp_path)).warehouse)


def test_build_emails_and_recipients(spark, data_dir, raw):
    expected = one_by_one.ReferenceWarehouse().load(raw)
    assert_rows_equal(loads.build_emails(spark, data_dir), expected.emails.values())
    assert_rows_equal(
        loads.build_recipients(spark, data_dir), expected.recipient_rows()
    )


def test_merge_batch(spark, data_dir, raw, tmp_path):
    old_recipient_counts = {
        row["email_id"]: row["n_recipients"]
        for row in one_by_one.read_reference_warehouse(data_dir).email_inventory()
    }
    merged_warehouse = one_by_one.read_reference_warehouse(data_dir).load(raw)
    expected = [
        row
        | {
            "is_new": row["email_id"] not in old_recipient_counts,
            "n_added": row["n_recipients"]
            - old_recipient_counts.get(row["email_id"], 0),
        }
        for row in merged_warehouse.email_inventory()
    ]
    assert_rows_equal(loads.merge_batch(spark, data_dir, str(tmp_path)), expected)
    merged_warehouse.assert_stored_as(Archive(spark, str(tmp_path)).warehouse)


def test_build_persons(spark, data_dir):
    expected = one_by_one.ReferenceWarehouse()
    for row in one_by_one.mentions(data_dir):
        expected.person_id(row["email"], row["display_name"])
    assert_rows_equal(loads.build_persons(spark, data_dir), expected.persons.values())


def test_upsert_persons(spark, data_dir, tmp_path):
    expected = one_by_one.read_reference_warehouse(data_dir)
    old_names = {
        address: row["display_name"] for address, row in expected.persons.items()
    }
    for row in one_by_one.mentions(data_dir):
        expected.person_id(row["email"], row["display_name"])
    for address, row in expected.persons.items():
        row["old_name"] = old_names.get(address)
        update_outcome = (
            "unchanged" if row["old_name"] == row["display_name"] else "renamed"
        )
        row["outcome"] = update_outcome if address in old_names else "inserted"
    assert_rows_equal(
        loads.upsert_persons(spark, data_dir, str(tmp_path)), expected.persons.values()
    )
    assert_rows_equal(Archive(spark, str(tmp_path)).persons, expected.persons.values())


def test_stream_best_names(spark, data_dir):
    assert_rows_equal(
        streams.stream_best_names(spark, data_dir),
        one_by_one.build_name_histories(one_by_one.mentions(data_dir)),
    )


@pytest.mark.parametrize("job", [loads.assign_ids, streams.stream_first_copies])
def test_one_row_per_message(spark, data_dir, messages, job):
    assert_rows_equal(job(spark, data_dir), messages)


def test_raw_daily_volume(spark, data_dir, messages):
    daily_counts = Counter(row["sent"].date() for row in messages if row["sent"])
    assert_rows_equal(
        reports.raw_daily_volume(spark, data_dir),
        [{"day": day, "n": n} for day, n in daily_counts.items()],
    )


def test_conflicting_copies(spark, data_dir, messages):
    conflicts = [
        row
        for row in messages
        if max(row["n_bodies"], row["n_senders"], row["n_dates"]) > 1
    ]
    assert_rows_equal(audits.conflicting_copies(spark, data_dir), conflicts)


def test_reconcile_export(spark, data_dir, messages):
    stored_emails = one_by_one.read_reference_warehouse(data_dir).emails
    for row in messages:
        existing = stored_emails.get(row["message_id"])
        row["email_id"] = existing and existing["email_id"]
        row["status"] = (
            "new"
            if not existing
            else "same" if existing["body"] == row["body"] else "changed"
        )
    assert_rows_equal(audits.reconcile_export(spark, data_dir), messages)


def test_export_quality_by_mailbox(spark, data_dir, raw, copies, messages):
    first_ords = {row["first_ord"] for row in messages}
    metrics_by_mailbox = defaultdict(Counter)
    for row in raw:
        metrics_by_mailbox[row["mailbox"]].update(
            n_rows=1, n_skipped=not row["message"]
        )
    for row in copies:
        metrics_by_mailbox[row["mailbox"]].update(
            n_no_id=row["id_from_body"],
            n_no_date=not row["sent"],
            n_no_sender=not row["from_email"],
            n_no_recipient=not any(row["lists"][role] for role in ("to", "cc", "bcc")),
            n_empty_body=not row["body"],
            n_duplicates=row["ord"] not in first_ords,
        )
    for mailbox, metrics in metrics_by_mailbox.items():
        metrics["mailbox"] = mailbox
    assert_rows_equal(
        audits.export_quality_by_mailbox(spark, data_dir), metrics_by_mailbox.values()
    )
