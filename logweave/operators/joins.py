"""Enriching events from a keyed table: current state or as of each event.

Only events produce output.  A table change never revises an event already
enriched, and events with a null key or value are dropped before joining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.scan import Measure, running_scan


def lookup_join(events: DataFrame, table: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Equi-join events to a table holding one row per key.

    No broadcast is forced.  With adaptive execution Spark measures the
    table side after its shuffle stage and switches to a broadcast join when
    it is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``; larger
    tables stay a sort-merge join, whose skewed partitions (hot users) are
    split by the skew-join rule.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    return events.join(table, on=on, how=how)


def asof_lookup(events: DataFrame, changes: DataFrame, key: str, time: str,
                order: list[str], value: str, block: list[Column]) -> DataFrame:
    """Each event with the table value as it stood at the event's time.

    ``changes`` is the table's changelog (key, time, order columns, value,
    null value = delete); ``events`` has key, time and the order columns.
    An event sees the change with the greatest (time, order) whose time is
    not after its own; a change at the same time as the event counts.  The
    result adds ``_found`` (a change exists) and ``value`` (null for a
    delete or no change).

    Both inputs are merged into one ordered stream per key and the last
    change is carried forward with a block scan, so a hot key is split by
    time slices rather than sent to one task.  Identical rows (repeated
    deliveries) are dropped inside the scan.
    """
    change_rows = changes.select(
        F.col(key), F.col(time), *[F.col(c) for c in order],
        F.lit(0).alias("_side"),
        F.struct(F.col(value).alias("v")).alias("_version"))
    event_cols = [c for c in events.columns]
    event_rows = events.select(
        F.col(key), F.col(time), *[F.col(c) for c in order],
        F.lit(1).alias("_side"),
        F.lit(None).cast(change_rows.schema["_version"].dataType).alias("_version"),
        F.struct(*[F.col(c) for c in event_cols]).alias("_event"))
    merged = change_rows.withColumn(
        "_event", F.lit(None).cast(event_rows.schema["_event"].dataType)
    ).unionByName(event_rows)
    scanned = running_scan(merged, [key], [time, "_side", *order], block,
                           [Measure("_asof", "last", F.col("_version"))])
    hits = scanned.where(F.col("_side") == 1)
    return hits.select("_event.*", F.col("_asof").isNotNull().alias("_found"),
                       F.col("_asof.v").alias(value))
