"""Orders checked against the stock of their time, and customers sorted into tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.joins import asof_lookup
from logweave.operators.payloads import decode_orders, decode_stock
from logweave.operators.scan import Measure, running_scan, time_block
from logweave.operators.tables import latest_per_key
from logweave.plans import stock
from logweave.plans.orders import ORDER, ORDERS_SQL, TOPIC, decoded_orders, valid_orders
from logweave.session import run_dir
from logweave.sources.sinks import topic_sink, write_table
from logweave.sources.topics import read_topic, spread

# Partitions of the topic that validations are published to.
VALIDATION_PARTITIONS = 3
VALIDATION = "id string, product string, quantity int, available int, state string"
# Shares of customers, from the top, at which the next tier begins.
TIERS = [("platinum", 0.25), ("gold", 0.5), ("silver", 0.75), ("bronze", 1.0)]


def validations(orders: DataFrame, levels: DataFrame) -> DataFrame:
    """New orders with the stock ``available`` at their time, and whether it suffices.

    ``orders`` has decoded orders and ``levels`` decoded stock records, both without
    rejects.  An id's first new order counts.  The latest stock record that isn't
    later than the order holds; without one, or after a tombstone, nothing is
    available.  There are few products, so the lookup goes through time blocks.
    """
    new = orders.where((F.col("state") == "CREATED") & F.col("id").isNotNull()
                       & F.col("product").isNotNull() & F.col("quantity").isNotNull())
    first = Window.partitionBy("id").orderBy(*ORDER)
    events = new.withColumn("_n", F.row_number().over(first)).where("_n = 1").select(*ORDER, "id", "product", "quantity")
    changes = levels.select(*ORDER, "product", F.col("quantity").alias("available"))
    seen = asof_lookup(events, changes, "product", "timestamp", ["partition", "offset"], "available", time_block())
    available = F.coalesce("available", F.lit(0))
    return seen.select("partition", "offset", "id", "product", "quantity", available.alias("available"),
                       F.when(F.col("quantity") <= available, "VALIDATED").otherwise("FAILED").alias("state"))


def order_validations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each new order can be met, published to a topic keyed by order id."""
    orders = decode_orders(spread(read_topic(spark, source_dir, TOPIC))).where(F.col("error").isNull())
    levels = decode_stock(read_topic(spark, source_dir, stock.TOPIC)).where(F.col("error").isNull())
    records = validations(orders, levels).select(
        "partition", "offset", F.col("id").alias("key"), F.to_json(F.struct("id", "product", "quantity", "available", "state")).alias("value"))
    topic = topic_sink(records, f"{run_dir(spark, 'order_validations')}/order-validations", VALIDATION_PARTITIONS)
    return topic.select(F.from_json("value", VALIDATION).alias("v")).select("v.*")


def customer_values(current: DataFrame) -> DataFrame:
    """``customer_id`` and the ``value`` of the orders that count, from each order's current record."""
    counted = current.where(F.col("customer_id").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull()
                            & ~F.col("state").eqNullSafe("FAILED"))
    return counted.groupBy("customer_id").agg(
        F.sum(F.col("quantity").cast("decimal(19,0)") * F.col("price")).cast("decimal(38,2)").alias("value"))


def tiers(customers: DataFrame, path: str) -> DataFrame:
    """``customers`` with their ``tier``, by how many have a greater ``value``.

    Equal values share a tier.  How many customers lie above a value is a running
    count over the sorted values, in the ranges that Spark sorts them into; they
    are kept at ``path``, as a range holds for all that follows.
    """
    below = F.negative("value")
    ranges = write_table(customers.groupBy(below.alias("below")).agg(F.count(F.lit(1)).alias("n"))
                         .repartitionByRange("below").withColumn("range", F.spark_partition_id()), path)
    above = running_scan(ranges, [], ["below"], [F.col("range")], [Measure("above", "sum", F.col("n"))], inclusive=False)
    share = F.col("above") / F.col("customers")
    tier = F.lit(None)
    for name, end in reversed(TIERS):
        tier = F.when(share < end, name).otherwise(tier)
    # The lowest value of each tier: one row each.
    borders = above.withColumn("customers", F.lit(customers.count())).groupBy(tier.alias("tier")).agg(
        F.negative(F.max("below")).alias("least")).collect()
    expression = F.lit(None).cast("string")
    for border in sorted(borders, key=lambda b: b["least"]):
        expression = F.when(F.col("value") >= F.lit(border["least"]), border["tier"]).otherwise(expression)
    return customers.withColumn("tier", expression)


def customer_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by the value of their orders, each published to the topic of its tier."""
    out = run_dir(spark, "customer_tiers")
    current = latest_per_key(valid_orders(decoded_orders(spark, source_dir, once=False)), ["id"], ORDER)
    customers = write_table(customer_values(current), f"{out}/values")
    records = tiers(customers, f"{out}/ranges").withColumn("key", F.col("customer_id").cast("string"))
    return write_table(records, f"{out}/topics", partition_by=["tier"]).select("customer_id", "value", "tier")


# DuckDB SQL computing the same results, used by the tests as an independent
# check.
ORDER_VALIDATIONS_SQL = ORDERS_SQL + r"""
, new AS (
  SELECT * FROM valid WHERE state = 'CREATED' AND product IS NOT NULL AND quantity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp, partition, "offset") = 1
), levels AS (
  SELECT timestamp, partition, "offset", decode(key) AS product, CASE WHEN value IS NOT NULL THEN CAST(
           ('0x' || hex(value))::BIGINT - CASE WHEN ('0x' || hex(value))::BIGINT >= 2147483648 THEN 4294967296 ELSE 0 END AS INTEGER)
         END AS quantity
  FROM stock_feed
  WHERE decode(key) IN ('JUMPERS', 'UNDERPANTS', 'STOCKINGS') AND (value IS NULL OR octet_length(value) = 4)
), seen AS (
  SELECT id, product, quantity, coalesce((
    SELECT l.quantity FROM levels l WHERE l.product = new.product AND l.timestamp <= new.timestamp
    ORDER BY l.timestamp DESC, l.partition DESC, l."offset" DESC LIMIT 1), 0) AS available
  FROM new
)
SELECT *, CASE WHEN quantity <= available THEN 'VALIDATED' ELSE 'FAILED' END AS state FROM seen
"""

CUSTOMER_TIERS_SQL = ORDERS_SQL + r"""
, cur AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1
), sums AS (
  SELECT customer_id, CAST(sum(quantity * price) AS DECIMAL(38, 2)) AS value FROM cur
  WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL AND state IS DISTINCT FROM 'FAILED'
  GROUP BY customer_id
), ranked AS (SELECT *, rank() OVER (ORDER BY value DESC) - 1 AS above, count(*) OVER () AS n FROM sums)
SELECT customer_id, value, CASE WHEN 4 * above < n THEN 'platinum' WHEN 2 * above < n THEN 'gold'
                                WHEN 4 * above < 3 * n THEN 'silver' ELSE 'bronze' END AS tier
FROM ranked
"""
