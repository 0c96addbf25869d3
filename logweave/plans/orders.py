"""Orders: JSON order records, their current state and per-state counts.

An order's records are ordered by (timestamp, partition, offset); rejects
never replace a valid record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.payloads import decode_orders, encode_orders
from logweave.operators.scan import time_block
from logweave.operators.tables import latest_per_key, regroup_changelog, regroup_counts
from logweave.session import run_dir
from logweave.sources.sinks import write_table
from logweave.sources.topics import distinct_records, read_topic, spread
from logweave.sources.upserts import read_index, upsert_batch

TOPIC = "order_feed"
ORDER = ["timestamp", "partition", "offset"]
ORDER_COLUMNS = ["id", "customer_id", "state", "product", "quantity", "price"]


def decoded_orders(spark: SparkSession, source_dir: str, once: bool = True) -> DataFrame:
    records = spread(read_topic(spark, source_dir, TOPIC))
    if once:
        records = distinct_records(records, "value", "timestamp")
    return decode_orders(records)


def valid_orders(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull() & F.col("id").isNotNull())


def ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order record typed, or marked as a reject."""
    return decoded_orders(spark, source_dir).select(
        "partition", "offset", *ORDER_COLUMNS, "error")


def publish_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders as keyed JSON records with explicit nulls, written to a topic."""
    valid = decoded_orders(spark, source_dir).where(F.col("error").isNull())
    return write_table(encode_orders(valid), f"{run_dir(spark, 'publish_json')}/topic")


def latest_order_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's latest valid record (copies of a record are the same record)."""
    valid = valid_orders(decoded_orders(spark, source_dir, once=False))
    return latest_per_key(valid, ["id"], ORDER).select(*ORDER_COLUMNS, "partition", "offset")


def _state_updates(spark: SparkSession, source_dir: str, once: bool) -> DataFrame:
    valid = valid_orders(decoded_orders(spark, source_dir, once=once))
    return valid.where(F.col("state").isNotNull()).select("id", "state", *ORDER)


def order_state_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per current state; emptied states stay with 0."""
    return regroup_counts(_state_updates(spark, source_dir, once=False), "id", "state", ORDER)


def order_state_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per record: the old state's count after leaving (step 0), the new one's (step 1)."""
    updates = _state_updates(spark, source_dir, once=False)
    out = regroup_changelog(updates, "id", "state", ORDER, time_block(), time_block(), dedupe=True)
    return out.select("partition", "offset", "step", "state", "count")


def customer_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, items and value over each order's current record.

    An order counts for the customer named by its latest valid record; items
    sum the quantities and value sums quantity times price (null fields count
    as nothing).  One customer may hold a large share of the orders; the
    per-customer sums are combined before the shuffle.
    """
    valid = valid_orders(decoded_orders(spark, source_dir, once=False))
    current = latest_per_key(valid, ["id"], ORDER).where(F.col("customer_id").isNotNull())
    line_value = (F.col("quantity").cast("decimal(28,2)") * F.col("price"))
    return (current.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("items"),
                 F.coalesce(F.sum(line_value), F.lit(0)).cast("decimal(38,2)").alias("value")))


def upsert_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders upserted by id into an index, the whole topic as one batch; returns the index."""
    decoded = decode_orders(spread(read_topic(spark, source_dir, TOPIC)), keep_value=True)
    docs = valid_orders(decoded).select("id", *ORDER, "value")
    root = f"{run_dir(spark, 'upsert_sink')}/index"
    upsert_batch(docs, root, 0, "id", ORDER)
    schema = "id string, timestamp timestamp, partition int, offset bigint, value string"
    return read_index(spark, root, "id", ORDER, schema=schema).select("id", "partition", "offset", "value")



# DuckDB SQL computing the same results, used by the tests as an independent
# check.
ORDERS_SQL = r"""
WITH rec AS (
  SELECT DISTINCT partition, "offset", timestamp, decode(value) AS t FROM order_feed
  WHERE value IS NOT NULL
), j AS (
  SELECT *, CASE WHEN json_valid(t) THEN t::JSON END AS js FROM rec
), f AS (
  SELECT *,
    json_type(js) AS jt,
    json_type(js, '$.id') AS id_t, json_type(js, '$.customerId') AS cust_t,
    json_type(js, '$.state') AS state_t, json_type(js, '$.product') AS product_t,
    json_type(js, '$.quantity') AS qty_t, json_type(js, '$.price') AS price_t,
    json_extract_string(js, '$.id') AS id_s, json_extract_string(js, '$.customerId') AS cust_s,
    json_extract_string(js, '$.state') AS state_s, json_extract_string(js, '$.product') AS product_s,
    json_extract_string(js, '$.quantity') AS qty_s, json_extract_string(js, '$.price') AS price_s
  FROM j
), c AS (
  SELECT *,
    coalesce(state_t, 'NULL') = 'NULL' OR (state_t = 'VARCHAR' AND state_s IN ('CREATED', 'VALIDATED', 'FAILED', 'SHIPPED')) AS state_ok,
    coalesce(product_t, 'NULL') = 'NULL' OR (product_t = 'VARCHAR' AND product_s IN ('JUMPERS', 'UNDERPANTS', 'STOCKINGS')) AS product_ok,
    coalesce(id_t, 'NULL') IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT') AS id_ok,
    coalesce(cust_t, 'NULL') = 'NULL' OR cust_t = 'BIGINT' OR (cust_t = 'UBIGINT' AND try_cast(cust_s AS BIGINT) IS NOT NULL) AS cust_ok,
    coalesce(qty_t, 'NULL') = 'NULL' OR (
      (qty_t IN ('BIGINT', 'UBIGINT') OR (qty_t = 'VARCHAR' AND regexp_full_match(qty_s, '[+-]?[0-9]+')))
      AND try_cast(qty_s AS INTEGER) IS NOT NULL) AS qty_ok,
    coalesce(price_t, 'NULL') = 'NULL' OR (
      price_t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
      AND regexp_full_match(price_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND try_cast(round(try_cast(regexp_replace(price_s, '^([+-]?[0-9]*\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) IS NOT NULL) AS price_ok
  FROM f
), e AS (
  SELECT *, CASE
    WHEN js IS NULL THEN 'malformed json'
    WHEN jt <> 'OBJECT' THEN 'not a json object'
    WHEN len(list_filter(json_keys(js), lambda k: k NOT IN ('id', 'customerId', 'state', 'product', 'quantity', 'price'))) > 0 THEN 'unknown field'
    WHEN NOT id_ok THEN 'bad id'
    WHEN NOT cust_ok THEN 'bad customerId'
    WHEN NOT state_ok THEN 'unknown state'
    WHEN NOT product_ok THEN 'unknown product'
    WHEN NOT qty_ok THEN 'bad quantity'
    WHEN NOT price_ok THEN 'bad price' END AS error
  FROM c
), o AS (
  SELECT partition, "offset", timestamp, t AS raw, error,
    CASE WHEN error IS NULL THEN id_s END AS id,
    CASE WHEN error IS NULL THEN try_cast(cust_s AS BIGINT) END AS customer_id,
    CASE WHEN error IS NULL THEN state_s END AS state,
    CASE WHEN error IS NULL THEN product_s END AS product,
    CASE WHEN error IS NULL THEN try_cast(qty_s AS INTEGER) END AS quantity,
    CASE WHEN error IS NULL THEN CAST(round(CAST(regexp_replace(price_s, '^([+-]?[0-9]*\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS price
  FROM e
), valid AS (SELECT * FROM o WHERE error IS NULL AND id IS NOT NULL)
"""

INGEST_ORDERS_SQL = ORDERS_SQL + r"""
SELECT partition, "offset", id, customer_id, state, product, quantity, price, error FROM o
"""

LATEST_ORDER_STATE_SQL = ORDERS_SQL + r"""
SELECT id, customer_id, state, product, quantity, price, partition, "offset" FROM valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1
"""

UPSERT_SINK_SQL = ORDERS_SQL + r"""
SELECT id, partition, "offset", raw AS value FROM valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1
"""

_STATES = ORDERS_SQL + r"""
, upd AS (SELECT * FROM valid WHERE state IS NOT NULL)
"""

ORDER_STATE_COUNTS_SQL = _STATES + r"""
, cur AS (
  SELECT id, state FROM upd
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1
)
SELECT s.state, count(cur.id) AS count
FROM (SELECT DISTINCT state FROM upd) s LEFT JOIN cur ON cur.state = s.state
GROUP BY s.state
"""

ORDER_STATE_CHANGELOG_SQL = _STATES + r"""
, moves AS (
  SELECT timestamp, partition, "offset", state,
         lag(state) OVER (PARTITION BY id ORDER BY timestamp, partition, "offset") AS prev
  FROM upd
), deltas AS (
  SELECT timestamp, partition, "offset", 0 AS step, prev AS state, -1 AS delta FROM moves WHERE prev IS NOT NULL
  UNION ALL
  SELECT timestamp, partition, "offset", 1 AS step, state, 1 AS delta FROM moves
)
SELECT partition, "offset", CAST(step AS INTEGER) AS step, state,
       CAST(sum(delta) OVER (PARTITION BY state ORDER BY timestamp, partition, "offset", step
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM deltas
"""

CUSTOMER_ORDER_TOTALS_SQL = ORDERS_SQL + r"""
, cur AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1
)
SELECT customer_id, count(*) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(CAST(quantity AS DECIMAL(28, 2)) * price), 0) AS DECIMAL(38, 2)) AS value
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
