"""Streams folded into tables, and tables turned back into changelogs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.scan import Measure, running_scan


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row of each key in ``order`` (all rows kept as they are).

    Planned as ``row_number() = 1``, which Spark runs with a partial window
    group limit before the shuffle: each input split keeps one row per key,
    so a hot key moves one row per split, not all of its rows.  Copies of a
    record tie and one of them is kept.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def compact_changelog(changelog: DataFrame, key: str = "key",
                      order: tuple[str, ...] = ("partition", "offset"),
                      keep_tombstones: bool = True) -> DataFrame:
    """The changelog reduced to the last record per non-null key.

    Tombstones (null values) are kept by default, so that a reader of the
    compacted log still deletes the key; original offsets are kept.
    """
    latest = latest_per_key(changelog.where(F.col(key).isNotNull()), [key], list(order))
    if not keep_tombstones:
        latest = latest.where(F.col("value").isNotNull())
    return latest


def table_from_changelog(changelog: DataFrame, key: str = "key",
                         order: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """A changelog read as a table: last value per key, deleted keys absent.

    Tombstones are dropped only after the latest record is chosen; filtering
    them first would revive older values of deleted keys.
    """
    return compact_changelog(changelog, key, order).where(F.col("value").isNotNull())


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key; partial counts are combined before the shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def running_count(df: DataFrame, key: str, order: list[str], block: list[Column],
                  name: str = "count", dedupe: bool = True) -> DataFrame:
    """Changelog of :func:`count_by_key`: each row with its key's count so far.

    ``dedupe`` drops identical rows (repeated deliveries) on the way.
    """
    return running_scan(df, [key], order, block,
                        [Measure(name, "count", F.lit(1))], dedupe=dedupe)


def regroup_counts(df: DataFrame, key: str, group: str, order: list[str]) -> DataFrame:
    """Keys counted by their current group; emptied groups stay with 0.

    ``df`` holds updates (key, group, order columns); a key's current group is
    that of its latest update.  Every group that was ever current for some key
    appears.  The latest update per key is a partial-limited window, and the
    group list is a distinct over a handful of values, so no step gathers a
    key or a group into one task.
    """
    current = latest_per_key(df.select(key, group, *order), [key], order)
    counts = current.groupBy(group).agg(F.count(F.lit(1)).alias("count"))
    groups = df.select(group).distinct()
    return (groups.join(counts, group, "left")
            .select(group, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def regroup_changelog(df: DataFrame, key: str, group: str, order: list[str],
                      key_block: list[Column], group_block: list[Column],
                      dedupe: bool = True) -> DataFrame:
    """Changelog of :func:`regroup_counts`.

    Each update emits the old group's count after the key leaves it
    (``step`` 0, only when the key had a group) and then the new group's
    count after the key joins it (``step`` 1), even when the group is
    unchanged.  Both the previous group of a key and the running count of a
    group are block scans, so neither a hot key nor a hot group (there may
    be only three) is gathered into one task.  ``dedupe`` removes repeated
    deliveries (identical rows) inside the first scan's shuffle.
    """
    prev = running_scan(df.select(key, group, *order), [key], order, key_block,
                        [Measure("_prev", "last", F.col(group))], inclusive=False, dedupe=dedupe)
    moves = prev.select(*order, F.explode(F.array(
        F.struct(F.lit(0).alias("step"), F.col("_prev").alias("_g"), F.lit(-1).alias("delta")),
        F.struct(F.lit(1).alias("step"), F.col(group).alias("_g"), F.lit(1).alias("delta")),
    )).alias("_m")).select(*order, "_m.step", F.col("_m._g").alias(group), "_m.delta")
    moves = moves.where(F.col(group).isNotNull())
    counted = running_scan(moves, [group], order + ["step"], group_block,
                           [Measure("count", "sum", F.col("delta"))])
    return counted.select(*order, F.col("step").cast("int").alias("step"), group,
                          F.col("count").cast("bigint").alias("count"))
