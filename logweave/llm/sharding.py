"""Shards of near-equal size by range partitioning with sampled splitters.

Rows are ordered by a key (for documents a hash of the text, so equal texts are
neighbours).  A sample in which a row's chance grows with its size gives the
quantiles that cut the key space into many ranges; a range that turns out
overfull is sampled again and cut further, inside one key too if need be.  The
exact sizes of the ranges then place every row on one line of bytes, which is
cut into shards of equal length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.tables import read_table, store

RANGE_ROWS = 200_000
RANGES_PER_SHARD = 8
SAMPLES_PER_RANGE = 50
WHOLE_GROUP = 0.02


def _range_of(keys: np.ndarray, ties: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many cuts (sorted key, tie pairs) lie at or before each (key, tie)."""
    low = np.searchsorted(cuts[:, 0], keys, "left")
    out = np.searchsorted(cuts[:, 0], keys, "right")
    for at in np.unique(low[out > low]):
        same = cuts[cuts[:, 0] == cuts[at, 0], 1]
        rows = (low == at) & (out > low)
        out[rows] = at + np.searchsorted(same, ties[rows], "right")
    return out


def _splitters(sample: pd.DataFrame, ranges: float) -> set[tuple[int, int]]:
    """Quantiles of a weighted sample; a cut falls inside a key only if the key fills a range."""
    sample = sample.sort_values(["key", "tie"])
    share = sample["draws"].sum() / ranges
    heavy = sample.groupby("key")["draws"].transform("sum") > share
    place = (sample["draws"].cumsum() // share).to_numpy()
    at = np.flatnonzero(np.diff(place, prepend=0) > 0)
    lowest = np.iinfo(np.int64).min
    return {(int(k), int(t) if h else lowest)
            for k, t, h in zip(sample["key"].iloc[at], sample["tie"].iloc[at], heavy.iloc[at])}


def shard_by_size(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    ``rows`` has the bigint columns ``key``, ``tie`` and ``size`` (above 0, no
    nulls) and any others; it is read several times, so pass a stored table.
    Shards differ by about one row's size, or by ``WHOLE_GROUP`` of a shard:
    rows of one key that take no more than that share stay in one shard.
    An empty table gives an empty result.
    """
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(1))).first()
    wanted = max(shards * RANGES_PER_SHARD, count // RANGE_ROWS)

    def sample(frame: DataFrame, volume: int, ranges: float) -> pd.DataFrame:
        luck = F.pmod(F.xxhash64("key", "tie", F.lit(7)), F.lit(1 << 20)) / F.lit(float(1 << 20))
        draws = F.floor(F.col("size") * F.lit(SAMPLES_PER_RANGE * ranges / volume) + luck)
        return frame.select("key", "tie", draws.alias("draws")).where("draws > 0").toPandas()

    cuts = _splitters(sample(rows, total, wanted), wanted) if count else set()
    while True:
        table = np.array(sorted(cuts), dtype=np.int64).reshape(-1, 2)

        @F.pandas_udf("int")
        def range_of(keys: pd.Series, ties: pd.Series) -> pd.Series:
            return pd.Series(_range_of(keys.to_numpy(), ties.to_numpy(), table))

        ranged = rows.withColumn("range", range_of("key", "tie"))
        sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.max("size").alias("largest")).toPandas()
        over = sizes[sizes["bytes"] > 3 * np.maximum(total / wanted, sizes["largest"])]
        found: set[tuple[int, int]] = set()
        if len(over):
            volume = int(over["bytes"].sum())
            parts = max(2.0, 2 * volume * wanted / total)
            found = _splitters(sample(ranged.where(F.col("range").isin(over["range"].tolist())), volume, parts), parts)
        if found <= cuts:
            break
        cuts |= found

    sizes = sizes.sort_values("range")
    sizes["before"] = sizes["bytes"].cumsum() - sizes["bytes"]
    before = rows.sparkSession.createDataFrame(
        [(int(r), int(b)) for r, b in zip(sizes["range"], sizes["before"])], "range int, before bigint")

    inside = Window.partitionBy("range").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, 0)
    group = Window.partitionBy("range", "key")
    placed = (ranged.join(before, "range")
              .withColumn("end", F.col("before") + F.sum("size").over(inside))
              .withColumn("group_size", F.sum("size").over(group))
              .withColumn("group_end", F.max("end").over(group)))
    middle = (F.when(F.col("group_size") <= F.lit(WHOLE_GROUP * total / shards),
                     F.col("group_end") - F.col("group_size") / 2)
              .otherwise(F.col("end") - F.col("size") / 2))
    placed = placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(total))).cast("int"))
    placed = placed.withColumn("at", F.row_number().over(
        Window.partitionBy("range", "shard").orderBy("key", "tie")))
    placed = store(placed, "sharding")
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy("range", "shard").agg(F.count(F.lit(1)).alias("rows"))
             .select("range", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")))
    return (placed.join(first, ["range", "shard"])
            .withColumn("slot", (F.col("first") + F.col("at") - 1).cast("long"))
            .select(*rows.columns, "shard", "slot"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shards of equal bytes for the ``documents`` table.

    A document's size is its UTF-8 length plus 8 (its id); a null text has no
    bytes and no checksum difference from an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = store(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.coalesce(F.col("doc_id"), F.lit(-1)).cast("long").alias("tie")), "sharding_rows")
    return shard_by_size(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
