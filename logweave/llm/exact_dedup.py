"""Exact duplicates of texts, where only possibly repeated rows are shuffled.

The first pass puts the fingerprints of all rows into Bloom filters, one pair
per task: bits set by any row, and bits set again by another row.  Merging two
pairs also marks the bits that both have set.  A row whose bits are all marked
may have a twin; the second pass shuffles those rows alone, and the rest pass
straight through.  False alarms only cost a shuffled row: groups are formed on
SHA-256 values.

The filter has ``BITS_PER_ROW`` bits a row up to ``MAX_BITS`` (128 MB).  Beyond
some 60 million rows it fills up and more single rows join the shuffle, of
about 50 bytes each; results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import read_table, store

BITS_PER_ROW = 16
MAX_BITS = 1 << 30
PROBES = 4
CHUNK_BYTES = 1 << 16
FILTER_TASKS = 64


def _bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The ``PROBES`` bit numbers of each hash, one row per hash (``bits`` is a power of two)."""
    h = hashes.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    probes = [(h + step * np.uint64(k * k + k)) & np.uint64(bits - 1) for k in range(PROBES)]
    return np.stack(probes, axis=1).astype(np.int64)


def _set(bitmap: np.ndarray, numbers: np.ndarray) -> None:
    numbers = np.unique(numbers)
    at = numbers >> 3
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(at) else at
    masks = np.left_shift(1, numbers & 7).astype(np.uint8)
    if len(at):
        bitmap[at[first]] |= np.bitwise_or.reduceat(masks, first)


def _test(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return (bitmap[numbers >> 3] >> (numbers & 7).astype(np.uint8)) & 1 == 1


def repeated_filter(hashes: DataFrame, column: str, rows: int) -> tuple[np.ndarray, int]:
    """A bitmap that marks every hash held by two or more of the ``rows`` rows, and some others."""
    bits = 1 << max(16, min(MAX_BITS, rows * BITS_PER_ROW) - 1).bit_length()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = (np.zeros(bits // 8, dtype=np.uint8) for _ in range(2))
        for batch in batches:
            values, counts = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_counts=True)
            numbers = _bits(values, bits)
            known = counts > 1
            known |= _test(once, numbers).all(axis=1)
            _set(again, numbers[known].ravel())
            _set(once, numbers.ravel())
        size = min(CHUNK_BYTES, len(once))
        for k in np.flatnonzero(once.reshape(-1, size).any(axis=1)):
            part = slice(k * size, (k + 1) * size)
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([k], pa.int32()), "once": [once[part].tobytes()],
                                              "again": [again[part].tobytes()]})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        once, again = (np.frombuffer(parts[c].iloc[0], dtype=np.uint8) for c in ("once", "again"))
        for o, a in zip(parts["once"].iloc[1:], parts["again"].iloc[1:]):
            other = np.frombuffer(o, dtype=np.uint8)
            again = again | np.frombuffer(a, dtype=np.uint8) | (once & other)
            once = once | other
        return pd.DataFrame({"chunk": parts["chunk"].iloc[:1], "again": [again.tobytes()]})

    merged = (hashes.select(column).coalesce(FILTER_TASKS)
              .mapInArrow(partial, "chunk int, once binary, again binary")
              .groupBy("chunk").applyInPandas(merge, "chunk int, again binary"))
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for row in merged.toLocalIterator():  # at most MAX_BITS / 8 bytes
        at = row.chunk * min(CHUNK_BYTES, len(bitmap))
        bitmap[at:at + len(row.again)] = np.frombuffer(row.again, dtype=np.uint8)
    return bitmap, bits


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays.

    Output, one row per input row: the id, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``.  A null text equals
    an empty one.  A null id counts as smaller than any other.  Where rows
    repeat the largest id, exactly one of them is kept.
    """
    spark = docs.sparkSession
    rows = store(docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("sha"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("hash", F.xxhash64("sha")), "exact_dedup")
    bitmap, bits = repeated_filter(rows, "hash", rows.count())
    shared = spark.sparkContext.broadcast(bitmap)  # bounded by MAX_BITS

    @F.pandas_udf("boolean")
    def maybe_repeated(hashes: pd.Series) -> pd.Series:
        return pd.Series(_test(shared.value, _bits(hashes.to_numpy(), bits)).all(axis=1))

    rows = rows.withColumn("maybe", maybe_repeated("hash"))
    alone = rows.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "sha")
    suspects = rows.where("maybe")
    # Stored, so that the join below can split the rows of one very common text.
    groups = store(suspects.groupBy("sha").agg(F.max(F.struct("id", "row")).alias("keep"),
                                               F.count(F.lit(1)).alias("group_size")), "exact_dedup_groups")
    together = suspects.join(groups, "sha").select(
        "id", F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "sha")
    return alone.unionByName(together).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept",
        F.lower(F.hex("sha")).alias("text_sha256"))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate report over the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
