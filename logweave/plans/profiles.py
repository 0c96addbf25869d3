"""What the user changelog says over time: profile periods, and users who left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.scan import Measure, running_scan, time_block
from logweave.operators.tables import compact_changelog, latest_per_key
from logweave.plans.purchases import PROFILES, PURCHASES, profile_changes
from logweave.session import run_dir
from logweave.sources.sinks import write_table
from logweave.sources.topics import RECORD_COLUMNS, distinct_records, read_topic

# Milliseconds of one user's changes that a task goes through.
SCANNED_MS = 86_400_000


def periods(changes: DataFrame) -> DataFrame:
    """A changelog (``key``, ``value``, ``timestamp``, ``partition``, ``offset``) as periods of each value.

    Output: ``key``, ``value``, ``valid_from`` and ``valid_to`` (null if the value still
    holds).  A null value ends a period and begins none; a repeated value goes on
    with the period; of changes at one time only the last counts.  Every change is
    compared with the one before it by block scans, so a key with very many changes
    is spread over tasks.
    """
    block = time_block(size_ms=SCANNED_MS)
    single = latest_per_key(changes, ["key", "timestamp"], ["partition", "offset"]).select("key", "value", "timestamp")
    seen = running_scan(single, ["key"], ["timestamp"], block, [
        Measure("_last", "last", F.struct("value"))], inclusive=False)
    moves = seen.where(~F.col("value").eqNullSafe(F.col("_last.value"))).select("key", "value", "timestamp")
    ended = running_scan(moves, ["key"], ["timestamp"], block, [
        Measure("_last", "last", F.struct("value", "timestamp"))], inclusive=False).select(
        "key", "_last.value", F.col("_last.timestamp").alias("valid_from"), F.col("timestamp").alias("valid_to"))
    lasting = latest_per_key(moves, ["key"], ["timestamp"]).select(
        "key", "value", F.col("timestamp").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    return ended.unionByName(lasting).where(F.col("value").isNotNull())


def profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which profile each user had from when to when."""
    return periods(profile_changes(spark, source_dir)).select(
        F.col("key").alias("user"), F.col("value").alias("profile"), "valid_from", "valid_to")


def forget_deleted_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The purchase topic rewritten to a new place without users whose profile is deleted.

    Users are compared by the bytes of their keys.  Purchases without a user stay.
    """
    current = compact_changelog(read_topic(spark, source_dir, PROFILES).select("key", "value", "partition", "offset"))
    deleted = current.where(F.col("value").isNull()).select("key")
    purchases = distinct_records(read_topic(spark, source_dir, PURCHASES), *RECORD_COLUMNS)
    return write_table(purchases.join(deleted, "key", "left_anti").select(*RECORD_COLUMNS),
                       f"{run_dir(spark, 'forget_deleted_users')}/topic")


# DuckDB SQL computing the same results, used by the tests as an independent
# check.
PROFILE_HISTORY_SQL = r"""
WITH single AS (
  SELECT decode(key) AS k, decode(value) AS v, timestamp FROM profile_updates WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key, timestamp ORDER BY partition DESC, "offset" DESC) = 1
), moves AS (
  SELECT * FROM single QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY k ORDER BY timestamp)
), ends AS (
  SELECT *, lead(timestamp) OVER (PARTITION BY k ORDER BY timestamp) AS valid_to FROM moves
)
SELECT k AS "user", v AS profile, timestamp AS valid_from, valid_to FROM ends WHERE v IS NOT NULL
"""

FORGET_DELETED_USERS_SQL = r"""
WITH last_rec AS (
  SELECT key, value FROM profile_updates WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY partition DESC, "offset" DESC) = 1
)
SELECT DISTINCT key, value, topic, partition, "offset", timestamp FROM purchase_events p
WHERE NOT EXISTS (SELECT 1 FROM last_rec l WHERE l.key = p.key AND l.value IS NULL)
"""
