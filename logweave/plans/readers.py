"""How far named readers have got in the topics, from the log of their commits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.jsonvalues import json_kind, json_text, with_json
from logweave.operators.scan import Measure, offset_block, running_scan
from logweave.operators.tables import latest_per_key
from logweave.plans.topics import TOPIC_TABLES
from logweave.sources.topics import read_topic, utf8

COMMITS = "reader_commits"


def commits(records: DataFrame) -> DataFrame:
    """The commits that readers hold: ``reader``, ``topic``, ``partition`` and ``committed_offset``.

    A reader's last valid record for a partition holds, also if it goes back; one
    with a null value withdraws the commit.
    """
    parsed = with_json(with_json(records.where(F.col("key").isNotNull()), utf8("key"), "_k"), utf8("value"), "_v")
    k, v = F.col("_k"), F.col("_v")

    def whole(variant: Column, path: str) -> Column:
        number = F.when(json_kind(variant, path).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), json_text(variant, path))
        return number.cast("bigint")

    typed = parsed.select(
        F.when(json_kind(k, "$.reader") == "STRING", json_text(k, "$.reader")).alias("reader"),
        F.when(json_kind(k, "$.topic") == "STRING", json_text(k, "$.topic")).alias("topic"),
        whole(k, "$.partition").alias("read_partition"), whole(v, "$.offset").alias("committed_offset"),
        F.col("value").isNull().alias("_withdrawn"), "partition", "offset")
    valid = typed.where("reader is not null and topic is not null and read_partition is not null"
                        " and (_withdrawn or committed_offset is not null)")
    held = latest_per_key(valid, ["reader", "topic", "read_partition"], ["partition", "offset"]).where("not _withdrawn")
    return held.select("reader", "topic", F.col("read_partition").try_cast("int").alias("partition"), "committed_offset")


def lag(held: DataFrame, records: DataFrame) -> DataFrame:
    """Per reader and partition of the topics it follows: its commit, and how many records follow.

    ``records`` has ``topic``, ``partition`` and ``offset`` of everything in the topics.
    Committed offsets are counted among the records' own, in one scan whatever the
    number of readers: each learns how many records lie before it.
    """
    place = ["topic", "partition"]
    marks = held.select(*place, F.col("committed_offset").alias("offset")).distinct().withColumn("n", F.lit(0))
    before = running_scan(marks.unionByName(records.select(*place, "offset").withColumn("n", F.lit(1))), place, ["offset", "n"],
                          offset_block()[1:], [Measure("before", "sum", F.col("n"))], inclusive=False)
    totals = records.select(*place, "offset").distinct().groupBy(*place).agg(F.count(F.lit(1)).alias("records"))
    read = before.where("n = 0").select(*place, F.col("offset").alias("committed_offset"), "before")
    followed = held.select("reader", "topic").distinct().join(totals, "topic").select("reader", *place)
    return (followed.unionByName(held.select("reader", *place)).distinct()
            .join(held, ["reader", *place], "left").join(totals, place, "left").join(read, [*place, "committed_offset"], "left")
            .select("reader", *place, "committed_offset",
                    (F.coalesce("records", F.lit(0)) - F.coalesce("before", F.lit(0))).cast("bigint").alias("pending")))


def reader_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many records each reader still has to read, by topic partition."""
    records = reduce(DataFrame.unionByName, (
        read_topic(spark, source_dir, table).select("topic", "partition", "offset") for table in TOPIC_TABLES))
    return lag(commits(read_topic(spark, source_dir, COMMITS)), records)


# DuckDB SQL computing the same results, used by the tests as an independent
# check.
READER_LAG_SQL = r"""
WITH parsed AS (
  SELECT partition AS p, "offset" AS o, value IS NULL AS withdrawn, CASE WHEN json_valid(decode(key)) THEN decode(key)::JSON END AS k,
         CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS v
  FROM reader_commits
), held AS (
  SELECT k->>'$.reader' AS reader, k->>'$.topic' AS topic, CAST(k->>'$.partition' AS INTEGER) AS partition,
         CAST(v->>'$.offset' AS BIGINT) AS committed_offset, withdrawn
  FROM parsed
  WHERE json_type(k, '$.reader') = 'VARCHAR' AND json_type(k, '$.topic') = 'VARCHAR' AND json_type(k, '$.partition') IN ('UBIGINT', 'BIGINT')
    AND (withdrawn OR json_type(v, '$.offset') IN ('UBIGINT', 'BIGINT'))
  QUALIFY row_number() OVER (PARTITION BY reader, topic, k->>'$.partition' ORDER BY p DESC, o DESC) = 1
), commits AS (SELECT * FROM held WHERE NOT withdrawn
), records AS (
  SELECT DISTINCT topic, partition, "offset" FROM (
    SELECT topic, partition, "offset" FROM bank_transactions UNION ALL SELECT topic, partition, "offset" FROM color_votes
    UNION ALL SELECT topic, partition, "offset" FROM text_lines UNION ALL SELECT topic, partition, "offset" FROM profile_updates
    UNION ALL SELECT topic, partition, "offset" FROM purchase_events UNION ALL SELECT topic, partition, "offset" FROM tweet_feed
    UNION ALL SELECT topic, partition, "offset" FROM connect_feed UNION ALL SELECT topic, partition, "offset" FROM order_feed
    UNION ALL SELECT topic, partition, "offset" FROM stock_feed)
), places AS (
  SELECT reader, topic, partition FROM commits
  UNION SELECT reader, topic, r.partition FROM commits JOIN (SELECT DISTINCT topic, partition FROM records) r USING (topic)
)
SELECT reader, topic, partition, any_value(committed_offset) AS committed_offset,
       count(r."offset") FILTER (committed_offset IS NULL OR r."offset" >= committed_offset) AS pending
FROM places LEFT JOIN commits USING (reader, topic, partition) LEFT JOIN records r USING (topic, partition)
GROUP BY reader, topic, partition
"""
