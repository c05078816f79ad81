"""Fixtures for the shared SparkSession and the input data directories used by job tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from mailframe.session import build_session
from mailframe.sources.scratch import CHECKPOINT_SETTING
from tests import awkward_archive
from tests.support import LARGE_DATA_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # A zone with DST and a half-hour offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Drop unused keys: every task deserializes the Hadoop configuration, a significant overhead for small jobs.
    hadoop_conf = session._jsc.hadoopConfiguration()
    for key in list(
        hadoop_conf.getValByRegex(r"^(yarn|mapreduce|ha|ipc|fs\.(s3a|azure|viewfs))\.")
    ):
        hadoop_conf.unset(key)
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a generated company archive of 1,600 emails."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small archive with hot keys, sparse 64-bit ids, nulls, dangling foreign keys and adversarial text."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_archive.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write an archive in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark):
    """Force large-data query plans by disabling broadcast joins and partition coalescing."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over both archives. The edge-case archive exercises the large-data code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
