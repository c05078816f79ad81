"""Scalability tests for large, skewed data: skew-aware joins, distributed ID assignment and efficient query plans."""

import datetime
import itertools
import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from mailframe.operators import retention
from mailframe.operators.best_names import best_names
from mailframe.operators.joins import CachedDimensionJoin, join_dimension
from mailframe.operators.numbering import assign_ids, with_running_total
from mailframe.operators.sizing import fits_broadcast, is_small_input
from mailframe.operators.warehouse import get_stored_recipient_keys
from mailframe.plans import audits, contacts, parsing, reports, searches
from mailframe.sources import scratch
from mailframe.sources.archive import Archive, write_warehouse
from mailframe.sources.snapshots import Snapshot, TableWrite
from tests import one_by_one
from tests.support import settings, collect_sorted_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: a third of the rows share one hot key and another third have a null key."""
    return scratch.materialize(
        spark.range(60_000).selectExpr(
            "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
        )
    )


@pytest.fixture(scope="module")
def dimension(spark):
    return scratch.materialize(
        spark.range(30_000).selectExpr("id AS key", "-id AS value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_dimension_matches_plain_join_and_spreads_hot_keys(
    spark, facts, dimension, as_if_large, plan_of, how
):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = join_dimension(facts, dimension, "key", how)
        assert "Broadcast" not in plan_of(joined_df)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            facts.join(dimension, "key", how)
        )
        assert (
            max(
                size
                for _, size in collect_sorted_tuples(
                    joined_df.groupBy(spark_partition_id()).count()
                )
            )
            < 60_000 / 8
        )


def test_dimension_is_broadcast_only_when_known_to_be_small(
    spark, facts, dimension, plan_of
):
    assert "BroadcastHashJoin" in plan_of(
        join_dimension(facts, dimension, "key", "left")
    )
    unknown_size_df = spark.createDataFrame([(7, 1)], "key long, value long")
    assert "SortMergeJoin LeftOuter" in plan_of(
        join_dimension(facts, unknown_size_df, "key", "left")
    )
    assert "Broadcast" not in plan_of(
        join_dimension(unknown_size_df.select("key"), unknown_size_df, "key", "left")
    )


def test_small_inputs_that_expand_in_memory_are_not_broadcast(spark, facts, plan_of):
    compressed_df = scratch.materialize(
        spark.range(2000).selectExpr("id AS key", "repeat('x', 20000) AS value")
    )
    exploded_df = spark.range(100_000).selectExpr(
        "explode(sequence(id * 30000, id * 30000 + 29999)) AS key"
    )
    for large_df in (compressed_df, exploded_df):
        assert is_small_input(large_df) and not fits_broadcast(large_df)
        assert "SortMergeJoin LeftOuter" in plan_of(
            join_dimension(facts, large_df, "key", "left")
        )


def test_size_estimate_for_stored_fixed_width_rows_runs_no_spark_job(
    spark, dimension, tmp_path
):
    dimension.write.parquet(str(tmp_path / "with space"))
    union_df = spark.read.parquet(str(tmp_path / "with space")).union(dimension)
    scheduler = spark._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    assert fits_broadcast(union_df.filter("key > 5").groupBy("key").agg(F.sum("value")))
    assert scheduler.numTotalJobs() == jobs_before
    (tmp_path / "with space" / "marker").touch()
    assert fits_broadcast(
        spark.read.schema(dimension.schema).parquet(str(tmp_path / "with space"))
    )


def test_broadcast_check_accounts_for_compression_and_row_fanout(spark):
    zeros_df = scratch.materialize(spark.range(1_000_000).selectExpr("0L AS key"))
    small_df = scratch.materialize(zeros_df.limit(2000))
    exploded_df = small_df.selectExpr("explode(sequence(key, 999)) AS key")
    for large_df in (zeros_df, exploded_df, small_df.join(small_df, "key")):
        assert is_small_input(large_df) and not fits_broadcast(large_df)
    assert fits_broadcast(zeros_df.distinct())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_small_fact_table_prefilters_large_dimension_with_broadcast_semi_join(
    spark, dimension, plan_of, how
):
    small_facts_df = spark.range(-2, 3).selectExpr("nullif(id, 0) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined_df = join_dimension(small_facts_df, dimension, "key", how)
        assert "BroadcastHashJoin LeftSemi" in plan_of(joined_df)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            small_facts_df.join(dimension, "key", how)
        )


def test_cached_dimension_join_does_not_reshuffle_facts(
    facts, dimension, as_if_large, plan_of
):
    cached_join = CachedDimensionJoin(facts, "key")
    first_df = cached_join.join(dimension)
    second_df = cached_join.join(dimension)
    plan_above_cache, cache_scan, _ = plan_of(second_df).partition("InMemoryTableScan")
    assert (
        cache_scan
        and "Exchange" not in plan_above_cache
        and "Sort " not in plan_above_cache
    )
    assert (
        collect_sorted_tuples(first_df)
        == collect_sorted_tuples(second_df)
        == collect_sorted_tuples(facts.join(dimension, "key"))
    )


def test_hot_keys_match_across_integer_widths(facts, dimension, as_if_large):
    int_key_df = dimension.withColumn("key", col("key").cast("int"))
    assert (
        join_dimension(facts, int_key_df, "key").count()
        == facts.join(dimension, "key").count()
    )


def test_ids_and_running_totals_are_continuous_across_partitions_with_skewed_keys(
    spark, as_if_large
):
    keys = sorted({*range(3000), *(2**power for power in range(63)), -(2**63)})
    df = spark.createDataFrame(
        [(key, key % 5) for key in random.Random(1).sample(keys, len(keys))],
        "key long, n long",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        ids_df = assign_ids(df, "id", ["key"], start=2**40).select("id", "key")
        totals_df = with_running_total(df, "total", "n", ["key"]).select("key", "total")
    assert collect_sorted_tuples(ids_df) == list(enumerate(keys, 2**40))
    assert collect_sorted_tuples(totals_df) == list(
        zip(keys, itertools.accumulate(key % 5 for key in keys))
    )


def test_best_names_matches_sequential_reference(spark):
    rng, rows, expected = random.Random(4), [], {}
    for seq in range(40_000):
        address = str(rng.randrange(4000))
        name = rng.choice(
            ["Ab", "Cd", "Ef", "CN=G", "CN=H", "I>", ""]
        ) + "x" * rng.randrange(5)
        rows.append((seq, address, name))
        expected[address] = one_by_one.choose_best_name(
            expected.get(address), one_by_one.display_name(name, address)
        )
    mentions_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "seq long, email string, raw_name string"
    )
    assert (
        dict(
            collect_sorted_tuples(best_names(mentions_df).select("email", "best_name"))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (reports.daily_volume, {"sent_utc"}),
        (reports.top_senders, {"from_person_id", "person_id", "display_name", "email"}),
        (audits.duplicate_bodies, {"body_sha256"}),
        (
            contacts.contact_edges,
            {"email_id", "from_person_id", "sent_utc", "person_id", "recipient_type"},
        ),
    ],
)
def test_jobs_prune_unused_columns(spark, sample_dir, plan_of, job, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(job(spark, sample_dir)))
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    ("job", "python_steps"),
    [
        (parsing.parse_messages, 0),
        (parsing.normalize_dates, 0),
        (parsing.fingerprint_messages, 1),
        (parsing.explode_addresses, 1),
        (parsing.derive_names, 1),
        (reports.raw_daily_volume, 1),
        (audits.reconcile_export, 1),
        (searches.watchlist_hits, 0),
        (searches.keyword_monthly_trend, 0),
    ],
)
def test_plans_have_at_most_one_python_udf_step_and_no_cross_joins(
    spark, sample_dir, plan_of, job, python_steps
):
    plan = plan_of(job(spark, sample_dir))
    assert (
        len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == python_steps
    )
    assert not re.search("BatchEvalPython|Cartesian|NestedLoop", plan)


def test_year_filter_prunes_partitions(spark, sample_dir, tmp_path, plan_of):
    emails_df = write_warehouse(
        Archive(spark, sample_dir).warehouse, str(tmp_path)
    ).emails
    assert re.search(
        r"PartitionFilters: .*year#\d+ = 2023", plan_of(emails_df.filter("year = 2023"))
    )
    assert re.search(
        r"PartitionFilters: .*year#\d+ >= 2023",
        plan_of(reports.run_sql(spark, str(tmp_path))),
    )


def test_purge_does_not_shuffle_emails(spark, sample_dir, as_if_large, plan_of):
    tables = Archive(spark, sample_dir).warehouse
    retention_policy = datetime.datetime(2022, 7, 1, tzinfo=datetime.UTC), "contract"
    expired_df = scratch.materialize(
        retention.find_expired_rows(tables, *retention_policy)
    )
    assert "Exchange" not in plan_of(
        retention.purge_expired_rows(tables, expired_df, *retention_policy).emails
    )


def test_scratch_tables_use_checkpoint_dir_and_preserve_unrelated_files(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "someone else's").touch()
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))
    with scratch.scratch_scope(spark):
        retained_df, discarded_df = (
            scratch.materialize(spark.range(3)) for _ in range(2)
        )
        scratch.discard(discarded_df, spark.range(1))
        assert retained_df.count() == 3 and len(list(tmp_path.glob("*/table-*"))) == 1
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_location(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    base_snapshot = Snapshot.latest(spark, str(tmp_path))
    staged_snapshot = base_snapshot.stage({"t": spark.range(1)})
    base_snapshot.publish({"t": spark.range(2)})
    with pytest.raises(FileExistsError):
        staged_snapshot.commit()
    assert Snapshot.latest(spark, str(tmp_path)).read("t").count() == 2


def test_max_id_is_tracked_across_appends_and_overwrites_without_table_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Snapshot, "read")
    writes = [
        ((0, 0), False, None),
        ((2**40, 2**40 + 2), True, 2**40 + 1),
        ((0, 5), True, 2**40 + 1),
        ((0, 3), False, 2),
    ]
    for id_range, append, expected_max in writes:
        Snapshot.latest(spark, str(tmp_path)).publish(
            {"rows": TableWrite(spark.range(*id_range), append, tracked=("id",))}
        )
        assert (
            Snapshot.latest(spark, str(tmp_path))
            .tracking({"rows": "id"})
            .largest("rows", "id")
            == expected_max
        )


def test_max_id_is_recomputed_after_untracked_append(spark, tmp_path):
    snapshot = Snapshot.latest(spark, str(tmp_path))
    for end, tracked_cols in [(3, ("id",)), (90, ()), (5, ("id",))]:
        snapshot = snapshot.publish(
            {"rows": TableWrite(spark.range(end), append=True, tracked=tracked_cols)}
        )
    assert snapshot.tracking({"rows": "id"}).largest("rows", "id") == 89


def test_stored_recipient_lookup_pushes_down_email_id_range(spark, sample_dir, plan_of):
    recipients_df = Archive(spark, sample_dir).email_recipients
    known_ids_df = spark.range(20, 60, 3).toDF("email_id")
    keys_df = get_stored_recipient_keys(recipients_df, known_ids_df)
    assert "GreaterThanOrEqual(email_id,20), LessThanOrEqual(email_id,59)" in plan_of(
        keys_df
    )
    assert (
        collect_sorted_tuples(keys_df)
        == collect_sorted_tuples(
            recipients_df.join(known_ids_df, "email_id").select(keys_df.columns)
        )
        != []
    )
    assert "Scan parquet" not in plan_of(
        get_stored_recipient_keys(recipients_df, known_ids_df.filter("email_id < 0"))
    )
