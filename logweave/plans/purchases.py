"""User profiles (a changelog table) and purchases (an event stream).

Profiles: records with a non-null key; a null value is a tombstone deleting
the user.  Purchases: records with both a key (the user) and a value.
Enriched text is ``Purchase=<p>, UserInfo=[<profile>]``, or
``Purchase=<p>, UserInfo=null`` (no brackets) when the user has no profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.joins import asof_lookup, lookup_join
from logweave.operators.scan import time_block
from logweave.operators.tables import compact_changelog, count_by_key, table_from_changelog
from logweave.session import run_dir
from logweave.sources.sinks import topic_sink, write_table
from logweave.sources.topics import decoded, distinct_records, read_topic

PROFILES = "profile_updates"
PURCHASES = "purchase_events"


def profile_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return decoded(read_topic(spark, source_dir, PROFILES).where(F.col("key").isNotNull()))


def purchases(spark: SparkSession, source_dir: str, once: bool = True) -> DataFrame:
    """Purchases: partition, offset, timestamp, user, purchase (each once with ``once``)."""
    records = read_topic(spark, source_dir, PURCHASES).where(
        F.col("key").isNotNull() & F.col("value").isNotNull())
    if once:
        records = distinct_records(records, "key", "value", "timestamp")
    return decoded(records).select(
        "partition", "offset", "timestamp", F.col("key").alias("user"),
        F.col("value").alias("purchase"))


def enriched_text(purchase: Column, profile: Column) -> Column:
    return F.when(profile.isNotNull(),
                  F.concat(F.lit("Purchase="), purchase, F.lit(", UserInfo=["), profile, F.lit("]"))
                  ).otherwise(F.concat(F.lit("Purchase="), purchase, F.lit(", UserInfo=null")))


def _enrich(events: DataFrame, table: DataFrame, how: str) -> DataFrame:
    profiles = table.select(F.col("key").alias("user"), F.col("value").alias("_profile"))
    joined = lookup_join(events, profiles, "user", how)
    return joined.select("partition", "offset", "user", "purchase",
                         enriched_text(F.col("purchase"), F.col("_profile")).alias("value"))


def latest_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile table: last value per user, deleted users absent."""
    return table_from_changelog(profile_changes(spark, source_dir)).select(
        "key", "value", "partition", "offset", "timestamp")


def compact_changelog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile changelog compacted to its last record per user, tombstones kept."""
    compacted = compact_changelog(profile_changes(spark, source_dir)).select(
        "key", "value", "partition", "offset", "timestamp")
    return write_table(compacted, f"{run_dir(spark, 'compact_changelog')}/topic")


def count_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase records per user."""
    return count_by_key(purchases(spark, source_dir), "user")


def enrich_purchases_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    table = table_from_changelog(profile_changes(spark, source_dir))
    return _enrich(purchases(spark, source_dir), table, "inner")


def enrich_purchases_left(spark: SparkSession, source_dir: str) -> DataFrame:
    table = table_from_changelog(profile_changes(spark, source_dir))
    return _enrich(purchases(spark, source_dir), table, "left")


def enrich_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both outputs from one left join: every row is 'left', matches also 'inner'.

    The join runs once; each matched row is emitted twice by an ``explode``
    rather than joining a second time.  Written partitioned by output, one
    folder per output topic.
    """
    table = table_from_changelog(profile_changes(spark, source_dir))
    profiles = table.select(F.col("key").alias("user"), F.col("value").alias("_profile"))
    joined = lookup_join(purchases(spark, source_dir), profiles, "user", "left")
    outputs = F.when(F.col("_profile").isNotNull(), F.array(F.lit("inner"), F.lit("left"))
                     ).otherwise(F.array(F.lit("left")))
    both = joined.select(F.explode(outputs).alias("output"), "partition", "offset", "user",
                         "purchase", enriched_text(F.col("purchase"), F.col("_profile")).alias("value"))
    written = write_table(both, f"{run_dir(spark, 'enrich_purchases')}/topics",
                          partition_by=["output"])
    return written.select("output", "partition", "offset", "user", "purchase", "value")


def _asof(spark: SparkSession, source_dir: str, how: str) -> DataFrame:
    changes = profile_changes(spark, source_dir).select(
        F.col("key").alias("user"), "timestamp", "partition", "offset", "value")
    # Repeated purchases are dropped inside the scan's shuffle.
    events = purchases(spark, source_dir, once=False)
    seen = asof_lookup(events, changes, "user", "timestamp", ["partition", "offset"],
                       "value", time_block())
    if how == "inner":
        seen = seen.where(F.col("value").isNotNull())
    return seen.select("partition", "offset", "user", "purchase",
                       enriched_text(F.col("purchase"), F.col("value")).alias("value"))


def enrich_purchases_asof_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases with the profile as it stood at their time; misses dropped."""
    return _asof(spark, source_dir, "inner")


def enrich_purchases_asof_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases with the profile as it stood at their time; misses kept."""
    return _asof(spark, source_dir, "left")


def topic_sink_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases re-published to a 3-partition topic, keys kept together and in order."""
    records = read_topic(spark, source_dir, PURCHASES).where(F.col("key").isNotNull()).select(
        "key", "value", "partition", "offset")
    written = topic_sink(decoded(records), f"{run_dir(spark, 'topic_sink')}/topic", 3)
    return written.select("key", "value", "partition", "offset")


# DuckDB SQL computing the same results, used by the tests as an independent
# check.
_PROFILES = r"""
WITH prof AS (
  SELECT decode(key) AS k, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v,
         partition, "offset", timestamp
  FROM profile_updates WHERE key IS NOT NULL
), last_rec AS (
  SELECT * FROM prof
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY partition DESC, "offset" DESC) = 1
), pur AS (
  SELECT DISTINCT partition, "offset", timestamp, decode(key) AS "user", decode(value) AS purchase
  FROM purchase_events WHERE key IS NOT NULL AND value IS NOT NULL
)
"""

LATEST_BY_KEY_SQL = _PROFILES + r"""
SELECT k AS key, v AS value, partition, "offset", timestamp FROM last_rec WHERE v IS NOT NULL
"""

COMPACT_CHANGELOG_SQL = _PROFILES + r"""
SELECT k AS key, v AS value, partition, "offset", timestamp FROM last_rec
"""

COUNT_BY_KEY_SQL = _PROFILES + r"""
SELECT "user", count(*) AS count FROM pur GROUP BY "user"
"""

_TEXT = r"""CASE WHEN prof_v IS NOT NULL
     THEN 'Purchase=' || purchase || ', UserInfo=[' || prof_v || ']'
     ELSE 'Purchase=' || purchase || ', UserInfo=null' END"""

ENRICH_PURCHASES_LEFT_SQL = _PROFILES + r"""
, j AS (
  SELECT pur.*, t.v AS prof_v FROM pur LEFT JOIN (SELECT * FROM last_rec WHERE v IS NOT NULL) t
  ON t.k = pur."user"
)
SELECT partition, "offset", "user", purchase, TEXT AS value FROM j
""".replace("TEXT", _TEXT)

ENRICH_PURCHASES_INNER_SQL = _PROFILES + r"""
, j AS (
  SELECT pur.*, t.v AS prof_v FROM pur JOIN (SELECT * FROM last_rec WHERE v IS NOT NULL) t
  ON t.k = pur."user"
)
SELECT partition, "offset", "user", purchase, TEXT AS value FROM j
""".replace("TEXT", _TEXT)

ENRICH_PURCHASES_SQL = _PROFILES + r"""
, j AS (
  SELECT pur.*, t.v AS prof_v FROM pur LEFT JOIN (SELECT * FROM last_rec WHERE v IS NOT NULL) t
  ON t.k = pur."user"
)
SELECT 'left' AS output, partition, "offset", "user", purchase, TEXT AS value FROM j
UNION ALL
SELECT 'inner' AS output, partition, "offset", "user", purchase, TEXT AS value FROM j
WHERE prof_v IS NOT NULL
""".replace("TEXT", _TEXT)

_ASOF = _PROFILES + r"""
, seen AS (
  SELECT pur.partition, pur."offset", pur."user", pur.purchase,
         (SELECT p.v FROM prof p WHERE p.k = pur."user" AND p.timestamp <= pur.timestamp
          ORDER BY p.timestamp DESC, p.partition DESC, p."offset" DESC LIMIT 1) AS prof_v
  FROM pur
)
"""

ENRICH_PURCHASES_ASOF_LEFT_SQL = _ASOF + r"""
SELECT partition, "offset", "user", purchase, TEXT AS value FROM seen
""".replace("TEXT", _TEXT)

ENRICH_PURCHASES_ASOF_INNER_SQL = _ASOF + r"""
SELECT partition, "offset", "user", purchase, TEXT AS value FROM seen WHERE prof_v IS NOT NULL
""".replace("TEXT", _TEXT)

PROFILE_TABLE_SQL = "SELECT key, value, partition, \"offset\" FROM (" + LATEST_BY_KEY_SQL + ")"
