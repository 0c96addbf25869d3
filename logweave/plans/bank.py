"""Bank balances from the transaction topic.

Transactions are JSON records keyed by account.  A balance is the number of
accepted transactions, their 64-bit amount sum and the latest transaction
time (never before the epoch, so a late transaction adds its amount without
moving the time back).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.instants import format_instant_millis
from logweave.operators.payloads import decode_transactions, encode_envelope
from logweave.operators.scan import Measure, offset_block, running_scan
from logweave.session import run_dir
from logweave.sources.sinks import write_table
from logweave.sources.topics import read_topic, spread

TOPIC = "bank_transactions"


def decoded_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction record once, decoded, rejects marked."""
    records = spread(read_topic(spark, source_dir, TOPIC))
    return decode_transactions(records).distinct()


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull()).select(
        "partition", "offset", "key", "amount", "time_ms")


def balances(transactions: DataFrame) -> DataFrame:
    """Per account: count, 64-bit amount sum and greatest time in epoch ms (>= 0).

    ``transactions`` must hold each accepted transaction once.  Partial
    aggregates are combined before the shuffle, so the hot account moves one
    row per input split.
    """
    return (transactions.groupBy("key")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("amount").cast("bigint").alias("amount"),
                 F.greatest(F.max("time_ms"), F.lit(0).cast("bigint")).alias("time_ms")))


def balance_json(table: DataFrame) -> DataFrame:
    """Balances with the time as ISO text and the compact JSON value."""
    t = table.withColumn("time", format_instant_millis(F.col("time_ms")))
    return t.select("key", "count", "amount", "time",
                    F.to_json(F.struct("count", "amount", "time")).alias("value"))


def ingest_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per transaction record: typed amount and time, or a reject reason."""
    return decoded_transactions(spark, source_dir).select(
        "partition", "offset", "key", "amount", "time", "error")


TRANSACTIONS_SQL = r"""
WITH rec AS (
  SELECT DISTINCT partition, "offset", decode(key) AS key,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v
  FROM bank_transactions
), j AS (
  SELECT *, CASE WHEN json_valid(v) THEN v::JSON END AS js FROM rec
), f AS (
  SELECT *,
         json_exists(js, '$.amount') AS has_amount,
         json_exists(js, '$.time') AS has_time,
         json_extract_string(js, '$.amount') AS amount_text,
         json_extract_string(js, '$.time') AS time_text
  FROM j
), n AS (
  SELECT *,
    coalesce(regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS numeric,
    CASE WHEN regexp_full_match(amount_text, '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_extract(amount_text, '^([+-]?[0-9]+)', 1) AS HUGEINT)
         WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trunc(CAST(amount_text AS DOUBLE)) AS HUGEINT) END AS trunc_amount,
    CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?Z') THEN
      epoch_ms(try_strptime(regexp_extract(time_text, '^([0-9-]+T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)', 1) ||
         CASE WHEN length(regexp_extract(time_text, '^[^T]+T([0-9:]+)', 1)) = 5 THEN ':00' ELSE '' END,
         '%Y-%m-%dT%H:%M:%S'))
      + CAST(rpad(coalesce(regexp_extract(time_text, '\.([0-9]+)Z$', 1), ''), 3, '0')[1:3] AS BIGINT) END AS time_ms
  FROM f
), e AS (
  SELECT *, CASE
    WHEN key IS NULL THEN 'null key'
    WHEN v IS NULL THEN 'null value'
    WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'not a json object'
    WHEN NOT coalesce(has_amount, false) THEN 'no amount field'
    WHEN NOT coalesce(has_time, false) THEN 'no time field'
    WHEN numeric AND NOT coalesce(trunc_amount BETWEEN -2147483648 AND 2147483647, false) THEN 'amount beyond 32 bits'
    WHEN time_ms IS NULL THEN 'invalid time' END AS error
  FROM n
), tx AS (
  SELECT partition, "offset", key, error,
         CASE WHEN error IS NULL THEN CAST(CASE WHEN numeric THEN trunc_amount ELSE 0 END AS BIGINT) END AS amount,
         CASE WHEN error IS NULL THEN time_ms END AS time_ms
  FROM e
), ok AS (SELECT * FROM tx WHERE error IS NULL)
"""

_ISO_TEXT = r"""CASE WHEN {ms} % 1000 = 0 THEN strftime(make_timestamp({ms} * 1000), '%Y-%m-%dT%H:%M:%SZ')
     ELSE strftime(make_timestamp({ms} * 1000), '%Y-%m-%dT%H:%M:%S.') || lpad(CAST({ms} % 1000 AS VARCHAR), 3, '0') || 'Z' END"""

# DuckDB SQL computing the same results, used by the tests as an independent
# check of the decoding rules and the aggregates.
BALANCE_BY_KEY_SQL = TRANSACTIONS_SQL + r"""
SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS amount,
       greatest(max(time_ms), 0) AS time_ms
FROM ok GROUP BY key
"""

INGEST_TRANSACTIONS_SQL = TRANSACTIONS_SQL + r"""
SELECT partition, "offset", key, amount, make_timestamp(time_ms * 1000) AS time, error FROM tx
"""

BANK_BALANCE_SQL = TRANSACTIONS_SQL + r"""
, b AS (
  SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS amount,
         greatest(max(time_ms), 0) AS time_ms
  FROM ok GROUP BY key
), t AS (SELECT key, count, amount, ISO AS time FROM b)
SELECT key, count, amount, time,
       '{"count":' || count || ',"amount":' || amount || ',"time":"' || time || '"}' AS value
FROM t
""".replace("ISO", _ISO_TEXT.format(ms="time_ms"))

BANK_BALANCE_CHANGELOG_SQL = TRANSACTIONS_SQL + r"""
, r AS (
  SELECT partition, "offset", key,
         count(*) OVER w AS count, CAST(sum(amount) OVER w AS BIGINT) AS amount,
         greatest(max(time_ms) OVER w, 0) AS time_ms
  FROM ok
  WINDOW w AS (PARTITION BY key ORDER BY partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT partition, "offset", key, count, amount, ISO AS time FROM r
""".replace("ISO", _ISO_TEXT.format(ms="time_ms"))


def balance_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed balances: key, count, amount, time_ms."""
    return balances(accepted(decoded_transactions(spark, source_dir)))


def bank_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """JSON balances keyed by account, written with the rejects set aside.

    Writes ``rejects`` (partition, offset, key, error) and ``balances`` under a
    fresh folder of the shared folder and returns the balances written.
    """
    out = run_dir(spark, "bank_balance")
    # Both outputs come from the decoded records; keep them rather than decode
    # twice (lost blocks are recomputed from the input).
    decoded = decoded_transactions(spark, source_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(decoded.where(F.col("error").isNotNull())
                    .select("partition", "offset", "key", "error"), f"{out}/rejects")
        return write_table(balance_json(balances(accepted(decoded))), f"{out}/balances")
    finally:
        decoded.unpersist()


def balance_changelog(transactions: DataFrame) -> DataFrame:
    """The balance after every accepted transaction, per account in offset order.

    A block scan: no account, however hot, is processed in one task.
    Duplicate deliveries are removed after the one repartition.
    """
    scanned = running_scan(
        transactions, ["key"], ["partition", "offset"], offset_block(),
        [Measure("count", "count", F.lit(1)),
         Measure("amount", "sum", F.col("amount")),
         Measure("time_ms", "max", F.col("time_ms"))],
        dedupe=True)
    return scanned.select(
        "partition", "offset", "key", F.col("count").cast("bigint").alias("count"),
        F.col("amount").cast("bigint").alias("amount"),
        format_instant_millis(F.greatest(F.col("time_ms"), F.lit(0).cast("bigint"))).alias("time"))


def bank_balance_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    records = spread(read_topic(spark, source_dir, TOPIC))
    return balance_changelog(accepted(decode_transactions(records)))


BALANCE_SCHEMA_FIELDS = [("count", "int64"), ("amount", "int64"), ("time", "string")]


def publish_schema_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balances as records whose JSON value carries its schema beside the payload."""
    table = balance_json(balance_by_key(spark, source_dir))
    records = encode_envelope(table, "key", BALANCE_SCHEMA_FIELDS)
    return write_table(records, f"{run_dir(spark, 'publish_schema_envelope')}/topic")


# A balance as a fold: the state is (count, amount, time_ms).
BALANCE_STATE = "count bigint, amount bigint, time_ms bigint"


def balance_init() -> tuple:
    return (0, 0, 0)


def balance_step(state: tuple, row: dict) -> tuple:
    count, amount, time_ms = state
    return (count + 1, amount + int(row["amount"]), max(time_ms, int(row["time_ms"])))


def balance_merge(left: tuple, right: tuple) -> tuple:
    return (left[0] + right[0], left[1] + right[1], max(left[2], right[2]))


def fold_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balances computed by folding each account's transactions in offset order.

    The same result as :func:`balance_by_key`, through the general ordered
    fold; the balance fold is associative, so hot accounts are folded in
    offset blocks in parallel and the block states merged.
    """
    from logweave.operators.fold import fold_by_key

    tx = accepted(decoded_transactions(spark, source_dir))
    return fold_by_key(tx, "key", ["partition", "offset"], balance_init, balance_step,
                       BALANCE_STATE, merge=balance_merge, block=offset_block())

BALANCE_STREAM_SQL = "SELECT key, count, amount, time FROM (" + BANK_BALANCE_SQL + ")"
