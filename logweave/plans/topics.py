"""Topic-level jobs: scans, replays, named readers and partition audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.payloads import decode_envelope
from logweave.session import run_dir
from logweave.sources import topics
from logweave.sources.resumable import NamedReader, read_reader_output, scan_run
from logweave.sources.sinks import write_table
from logweave.sources.topics import distinct_records, read_topic, utf8

TRANSACTIONS = "bank_transactions"
# The topic tables of the project, audited together.
TOPIC_TABLES = ["bank_transactions", "color_votes", "text_lines", "profile_updates",
                "purchase_events", "tweet_feed", "connect_feed", "order_feed", "stock_feed"]


def topic_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction topic from the earliest offset, decoded, each record once."""
    return topics.topic_scan(read_topic(spark, source_dir, TRANSACTIONS))


def offset_range_scan(spark: SparkSession, source_dir: str, partition: int = 0,
                      start_offset: int = 3, n: int = 5) -> DataFrame:
    """Replay of ``n`` records of one partition from ``start_offset``."""
    return topics.offset_range_scan(read_topic(spark, source_dir, TRANSACTIONS),
                                    partition, start_offset, n)


def partition_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, copies, offset range, gaps and latest time per topic partition."""
    tables = [read_topic(spark, source_dir, t).select("topic", "partition", "offset", "timestamp")
              for t in TOPIC_TABLES]
    return topics.partition_audit(reduce(DataFrame.unionByName, tables))


def resumable_scan(spark: SparkSession, source_dir: str, reader: str = "reader",
                   cap: int = 100_000) -> DataFrame:
    """A named reader taking batches of at most ``cap`` records until caught up.

    Each batch is a Spark job with a commit of its own, so ``cap`` should be
    large for a large topic.
    """
    root = f"{run_dir(spark, 'resumable_scan')}/readers"
    records = read_topic(spark, source_dir, TRANSACTIONS).select(
        "partition", "offset", utf8("key").alias("key"), utf8("value").alias("value"))
    named = NamedReader(spark, root, reader, cap)
    scan_run(named, records)
    schema = "partition int, offset bigint, key string, value string, reader string"
    return read_reader_output(spark, named.output_path(), schema).select(
        "reader", "batch_id", "partition", "offset", "key", "value")


def schema_envelope_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The connector feed as a typed table; schemaless or malformed values set aside.

    Writes ``rejects`` (partition, offset, error) and ``table`` under a fresh
    folder of the shared folder and returns the table written.
    """
    out = run_dir(spark, "schema_envelope_table")
    records = distinct_records(read_topic(spark, source_dir, "connect_feed"), "value")
    decoded = decode_envelope(records)
    write_table(decoded.where(F.col("error").isNotNull()).select("partition", "offset", "error"),
                f"{out}/rejects")
    return write_table(decoded.where(F.col("error").isNull()).drop("error"), f"{out}/table")


# DuckDB SQL computing the same results, used by the tests as an independent
# check.
TOPIC_SCAN_SQL = r"""
SELECT DISTINCT decode(key) AS key, decode(value) AS value, topic, partition, "offset", timestamp
FROM bank_transactions
"""

OFFSET_RANGE_SCAN_SQL = r"""
SELECT DISTINCT decode(key) AS key, decode(value) AS value, partition, "offset", timestamp
FROM bank_transactions
WHERE partition = 0 AND "offset" IN (
  SELECT DISTINCT "offset" FROM bank_transactions WHERE partition = 0 AND "offset" >= 3
  ORDER BY "offset" LIMIT 5)
"""

PARTITION_AUDIT_SQL = r"""
WITH rows AS (
  SELECT topic, partition, "offset", timestamp FROM bank_transactions
  UNION ALL SELECT topic, partition, "offset", timestamp FROM color_votes
  UNION ALL SELECT topic, partition, "offset", timestamp FROM text_lines
  UNION ALL SELECT topic, partition, "offset", timestamp FROM profile_updates
  UNION ALL SELECT topic, partition, "offset", timestamp FROM purchase_events
  UNION ALL SELECT topic, partition, "offset", timestamp FROM tweet_feed
  UNION ALL SELECT topic, partition, "offset", timestamp FROM connect_feed
  UNION ALL SELECT topic, partition, "offset", timestamp FROM order_feed
  UNION ALL SELECT topic, partition, "offset", timestamp FROM stock_feed
)
SELECT topic, partition, count(DISTINCT "offset") AS records,
       count(*) - count(DISTINCT "offset") AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       max(timestamp) AS last_timestamp
FROM rows GROUP BY topic, partition
"""

SCHEMA_ENVELOPE_TABLE_SQL = r"""
WITH rec AS (
  SELECT DISTINCT partition, "offset", decode(value) AS t FROM connect_feed WHERE value IS NOT NULL
), j AS (SELECT *, CASE WHEN json_valid(t) THEN t::JSON END AS js FROM rec)
SELECT partition, "offset",
  try_cast(json_extract_string(js, '$.payload.Id') AS BIGINT) AS id,
  make_timestamp(try_cast(json_extract_string(js, '$.payload.CreatedAt') AS BIGINT) * 1000) AS created_at,
  json_extract_string(js, '$.payload.Text') AS text,
  json_extract_string(js, '$.payload.Lang') AS lang,
  try_cast(json_extract_string(js, '$.payload.Retweet') AS BOOLEAN) AS retweet,
  CAST(json_extract(js, '$.payload.Hashtags') AS VARCHAR[]) AS hashtags,
  try_cast(json_extract_string(js, '$.payload.User.Id') AS BIGINT) AS user_id,
  json_extract_string(js, '$.payload.User.ScreenName') AS screen_name,
  try_cast(json_extract_string(js, '$.payload.User.FollowersCount') AS INTEGER) AS followers_count
FROM j
WHERE json_type(js) = 'OBJECT' AND json_exists(js, '$.schema') AND json_type(js, '$.payload') = 'OBJECT'
"""
