"""Shared fixtures: a local Spark session and the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables (and the small
``odd`` copy with nulls and repeats) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    if REPO not in sys.path:
        sys.path.insert(0, REPO)
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[4]")
               .appName("logweave-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # Jobs write under the session's shared folder; name one only if unset.
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


T0 = dt.datetime(2019, 12, 1, 10, 0, 0, tzinfo=dt.timezone.utc)


def record_rows(rows, topic="test-topic"):
    """Rows in the record schema from (key, value, partition, offset[, timestamp]) tuples.

    Text keys and values are encoded as UTF-8; a missing timestamp is T0
    plus the offset in seconds.
    """
    out = []
    for r in rows:
        key, value, partition, offset = r[:4]
        ts = r[4] if len(r) > 4 else T0 + dt.timedelta(seconds=offset)
        enc = (lambda x: None if x is None else (x if isinstance(x, bytes) else x.encode("utf-8")))
        out.append((enc(key), enc(value), topic, partition, offset, ts))
    return out


@pytest.fixture
def records(spark):
    from logweave.sources.topics import RECORD_SCHEMA

    def make(rows, topic="test-topic"):
        return spark.createDataFrame(record_rows(rows, topic), RECORD_SCHEMA)
    return make


@pytest.fixture
def topic_dir(spark, tmp_path):
    """Write record rows as ``<table>.parquet`` in a folder of topic tables."""
    from logweave.sources.topics import RECORD_SCHEMA

    def make(tables: dict[str, list]):
        folder = tmp_path / "topics"
        for table, rows in tables.items():
            df = spark.createDataFrame(record_rows(rows, table), RECORD_SCHEMA)
            df.coalesce(1).write.parquet(str(folder / f"{table}.parquet"))
        return str(folder)
    return make
