"""Product stock from a changelog of binary 32-bit integer values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.payloads import decode_stock
from logweave.operators.scan import Measure, offset_block, running_scan
from logweave.operators.tables import latest_per_key
from logweave.sources.topics import distinct_records, read_topic

TOPIC = "stock_feed"


def numeric_topic_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stock record decoded, with unknown products and wrong widths marked."""
    records = distinct_records(read_topic(spark, source_dir, TOPIC), "key", "value", "timestamp")
    return decode_stock(records).select("partition", "offset", "product", "quantity", "error")


def levels(decoded: DataFrame) -> DataFrame:
    """Per product, the latest valid record unless it is a tombstone."""
    valid = decoded.where(F.col("error").isNull())
    latest = latest_per_key(valid, ["product"], ["partition", "offset"])
    return latest.where(F.col("quantity").isNotNull()).select(
        "product", "quantity", "partition", "offset")


def stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock per product."""
    return levels(decode_stock(read_topic(spark, source_dir, TOPIC)))


def changes(decoded: DataFrame) -> DataFrame:
    """Every valid stock record with the level before it and by how much it moves the level.

    There are few products with many records each, so a product is gone through in
    blocks of offsets.  Copies of a record are dropped on the way.
    """
    valid = decoded.where(F.col("error").isNull()).select("partition", "offset", "timestamp", "product", "quantity")
    seen = running_scan(valid, ["product"], ["partition", "offset"], offset_block(), [
        Measure("_last", "last", F.struct("quantity"))], inclusive=False)
    log = seen.withColumn("previous_quantity", F.col("_last.quantity"))

    def level(column: str) -> Column:
        return F.coalesce(F.col(column).cast("bigint"), F.lit(0))

    return log.select("partition", "offset", "timestamp", "product", "quantity", "previous_quantity",
                      (level("quantity") - level("previous_quantity")).alias("change"))


def stock_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a product's stock, with the level before and after."""
    return changes(decode_stock(read_topic(spark, source_dir, TOPIC)))


# DuckDB SQL computing the same results, used by the tests as an independent
# check.
_STOCK = r"""
WITH rec AS (SELECT DISTINCT partition, "offset", key, value FROM stock_feed
), d AS (
  SELECT partition, "offset", decode(key) AS product,
         CASE WHEN key IS NULL THEN 'null key'
              WHEN decode(key) NOT IN ('JUMPERS', 'UNDERPANTS', 'STOCKINGS') THEN 'unknown product'
              WHEN value IS NOT NULL AND octet_length(value) <> 4 THEN 'value is not 4 bytes' END AS error,
         value
  FROM rec
), typed AS (
  SELECT partition, "offset", product, error,
         CASE WHEN error IS NULL AND value IS NOT NULL THEN
           CAST(CASE WHEN ('0x' || hex(value))::BIGINT >= 2147483648
                     THEN ('0x' || hex(value))::BIGINT - 4294967296
                     ELSE ('0x' || hex(value))::BIGINT END AS INTEGER) END AS quantity
  FROM d
)
"""

NUMERIC_TOPIC_TABLE_SQL = _STOCK + 'SELECT partition, "offset", product, quantity, error FROM typed'

STOCK_LEVELS_SQL = _STOCK + r"""
SELECT product, quantity, partition, "offset" FROM (
  SELECT * FROM typed WHERE error IS NULL
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY partition DESC, "offset" DESC) = 1
) WHERE quantity IS NOT NULL
"""

STOCK_LEVELS_STREAM_SQL = "SELECT product, quantity FROM (" + STOCK_LEVELS_SQL + ")"

STOCK_CHANGE_LOG_SQL = _STOCK + r"""
, log AS (
  SELECT *, lag(quantity) OVER (PARTITION BY product ORDER BY partition, "offset") AS previous_quantity FROM typed WHERE error IS NULL
)
SELECT partition, "offset", timestamp, product, quantity, previous_quantity,
       CAST(coalesce(quantity, 0) AS BIGINT) - coalesce(previous_quantity, 0) AS change
FROM log JOIN (SELECT DISTINCT partition, "offset", timestamp FROM stock_feed) USING (partition, "offset")
"""
