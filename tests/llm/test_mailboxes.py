"""Check that filters which avoid shuffling text keep the same rows regardless of input partitioning."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from mailframe.llm import exact_dedup, quality_classifier, simhash
from mailframe.llm.mailboxes import join_lookup
from mailframe.session import overriding
from mailframe.sources.scratch import materialize
from tests.llm.corpus import make_docs_df, random_prose

TEXTS, COPIES = 40, 10


def drop_low_quality(docs):
    accept_all_classifier = quality_classifier.fit_classifier(
        docs, docs.selectExpr("doc_id", "1 AS quality").limit(0)
    )
    return quality_classifier.drop_low_quality(
        docs, accept_all_classifier, "doc_id", "doc_id"
    )


def ids_of(frame):
    return sorted(row.doc_id for row in frame.collect())


@pytest.fixture(scope="module")
def docs(spark):
    """Return a multi-file corpus with some texts duplicated under other IDs and one fully duplicated row."""
    texts = [random_prose(random.Random(seed), 80) for seed in range(TEXTS)]
    return materialize(
        make_docs_df(
            spark, [*enumerate(texts + texts[:COPIES]), (3, texts[3])]
        ).repartition(5)
    )


@pytest.mark.parametrize(
    ("drop", "expected"),
    [
        (exact_dedup.drop_exact_duplicates, [*range(TEXTS)]),
        (simhash.drop_near_duplicates, [*range(TEXTS)]),
        (drop_low_quality, sorted([*range(TEXTS + COPIES), 3])),
    ],
)
def test_filters_tolerate_file_splits_changing_mid_query(spark, docs, drop, expected):
    # Spark sizes file splits by the number of cores, so losing an executor changes the splits of later scans.
    filtered_df = drop(docs)
    scheduler = spark._jsc.sc().dagScheduler()
    min_partitions_key = "spark.sql.files.minPartitionNum"
    initial_job_count = scheduler.numTotalJobs()
    with overriding(
        spark, {min_partitions_key: spark.sparkContext.defaultParallelism}
    ), ThreadPoolExecutor(1) as pool:
        ids_future = pool.submit(ids_of, filtered_df)
        while scheduler.numTotalJobs() == initial_job_count and not ids_future.done():
            time.sleep(0.001)
        spark.conf.set(min_partitions_key, "2")
        assert ids_future.result() == expected


def test_dedup_tolerates_shuffle_partitions_coalesced_differently_per_stage(
    spark, docs
):
    aqe_conf = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    with overriding(spark, aqe_conf):
        assert ids_of(
            exact_dedup.drop_exact_duplicates(docs.repartition("doc_id"))
        ) == [*range(TEXTS)]


def test_dedup_result_supports_coalesce_and_union(docs):
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert ids_of(deduped_df.coalesce(1)) == [*range(TEXTS)]
    assert ids_of(docs.union(deduped_df)) == sorted([*ids_of(docs), *range(TEXTS)])


def test_join_lookup_matches_keys_regardless_of_source_partition(spark):
    lookup_df = spark.range(3000).selectExpr(
        "INT(id DIV 20) AS sender", "id AS key", "nullif(-id, -7) AS answer"
    )
    joined_df = join_lookup(spark.range(0, 3010, 1, 4), "value", col("id"), lookup_df)
    assert dict(joined_df.collect()) == {
        key: -key if key < 3000 and key != 7 else None for key in range(3010)
    }
