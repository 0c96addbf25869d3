"""Connecting similar items through shared signatures, without comparing all pairs.

Each item is first compared with one leader per signature.  Items that this
leaves in different groups are compared with one likely partner, and what then
still is in different groups, with each other.  So a large group of near copies
costs a few pairs per item, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.packed import mix, pack
from logweave.llm.tables import store

# Signatures grouped before the shuffle, pairs compared at a time, and items of
# one signature compared in one task.
GROUPED = 1 << 21
COMPARED = 1 << 20
CROWD = 2048
# Buckets of signatures hold those of this many items, some 100,000 to 600,000 signatures;
# links within a chunk travel in pieces of LINKS.
BUCKET_ITEMS = 4096
LINKS = 4096

SHARED = "signature long, key long, leader long"

# Turns batches of any table into batches of ``key`` and ``signatures``.
Sign = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
# Sizes and sketches of both sides; false for pairs that are surely not linked.
Near = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _rows(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _bytes_of(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values`` between every two of ``cuts``, as binaries."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _shared_signatures(sets: DataFrame, sign: Sign, buckets: int) -> DataFrame:
    """Signatures held by several sets, each set with a leader it shares the signature with.

    Sets are grouped where they lie; only the first of each group meets those of
    other input chunks, so a signature that everything shares brings one entry per
    chunk.  Entries are shuffled in packed arrays, one per chunk and bucket of
    signatures: 32 bits tell the signatures of a bucket apart, and the rare two
    that fall together only bring candidates that are then found to differ.
    """
    names = ["bucket", "signatures", "keys"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def grouped() -> pa.RecordBatch:
            signature, key = np.concatenate(held[0]), np.concatenate(held[1])
            bucket = (signature >> np.uint64(32)) % np.uint64(buckets)
            signature = (bucket << np.uint64(32) | signature & np.uint64(0xFFFFFFFF)).view(np.int64)
            signature, key, leader, head = _led(signature, key)
            # A group's first set goes to the signature's bucket, the links within the group
            # (three numbers each) to any.
            first, keys = signature[head], key[head]
            filled, at = np.unique(first >> 32, return_index=True)
            several = ~(head & np.r_[head[1:], True])
            links = np.stack([signature[several], key[several], leader[several]], 1).ravel()
            pieces = np.r_[np.arange(0, len(links), 3 * LINKS), len(links)]
            spread = -1 - (mix((links[pieces[:-1]] ^ links[pieces[:-1] + 1]).view(np.uint64)) >> np.uint64(1)).view(np.int64)
            cuts = np.r_[at, len(first)]
            return pa.RecordBatch.from_arrays([
                pa.array(np.r_[filled, spread]),
                pa.concat_arrays([_bytes_of(first.astype(np.uint32), cuts), _bytes_of(links[:0], np.zeros(len(pieces), np.int64))]),
                pa.concat_arrays([_bytes_of(keys, cuts), _bytes_of(links, pieces)])], names=names)

        held: tuple[list, list] = ([], [])
        size = 0
        for batch in sign(batches):
            raw, cuts = pack(batch.column("signatures"))
            held[0].append(np.frombuffer(raw.tobytes(), np.uint64))
            held[1].append(np.repeat(batch.column("key").to_numpy(), np.diff(cuts) // 8))
            size += len(held[1][-1])
            if size >= GROUPED:
                yield grouped()
                held, size = ([], []), 0
        if size:
            yield grouped()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def met() -> pa.RecordBatch:
            low = np.concatenate([np.frombuffer(s, np.uint32) for s, _ in held]).astype(np.int64)
            signature, key, leader, head = _led(last << 32 | low, np.concatenate([np.frombuffer(k, np.int64) for _, k in held]))
            alone = head & np.r_[head[1:], True]
            return _rows([signature[~alone], key[~alone], leader[~alone]], ["signature", "key", "leader"])

        held: list[tuple[bytes, bytes]] = []
        last = -1
        for batch in batches:
            for bucket, signatures, keys in zip(*(batch.column(c).to_pylist() for c in names)):
                if bucket < 0:
                    yield _rows(list(np.frombuffer(keys, np.int64).reshape(-1, 3).T), ["signature", "key", "leader"])
                    continue
                if bucket != last and held:
                    yield met()
                    held = []
                last = bucket
                held.append((signatures, keys))
        if held:
            yield met()

    return store(sets.mapInArrow(split, "bucket long, signatures binary, keys binary")
                 .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(gather, SHARED), "shared_signatures")


def _led(signature: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct entries by signature and key, the lowest key of each signature, and where each signature starts."""
    order = np.lexsort((key, signature))
    signature, key = signature[order], key[order]
    new = np.r_[True, (signature[1:] != signature[:-1]) | (key[1:] != key[:-1])]
    signature, key = signature[new], key[new]
    head = np.r_[True, signature[1:] != signature[:-1]]
    return signature, key, key[head][np.cumsum(head) - 1], head


def _sketches(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return pack(batch.column(column))[0].reshape(batch.num_rows, -1)


def _pairs_across(shared: DataFrame, groups: DataFrame, sketches: DataFrame, near: Near, one_each: bool) -> DataFrame:
    """Pairs that share a signature, lie in different groups, and may be similar.

    With ``one_each``, at most one pair for each item and signature.

    Many sets with one signature are dealt into blocks, and every two blocks meet
    in a task of their own.
    """
    rows = shared.select("signature", "key").distinct().join(groups, "key", "left").select(
        "signature", "key", F.coalesce("component", "key").alias("component"))
    mixed = store(rows.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low <> high").select("signature", F.ceil(F.col("n") / CROWD).cast("int").alias("blocks")), "mixed")
    rows = rows.join(mixed, "signature").join(sketches, "key").withColumn(
        "mine", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("signature", F.least("mine", "other"), F.greatest("mine", "other")).alias("meeting"),
        "key", "component", "size", "sketch")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            if batch is None:
                whole, rest = rest, None
            else:
                table = pa.Table.from_batches([rest, batch] if rest is not None else [batch]).combine_chunks()
                joined = table.to_batches()[0]
                meeting = joined.column("meeting").to_numpy()
                cut = int(np.searchsorted(meeting, meeting[-1]))
                whole, rest = joined.slice(0, cut), joined.slice(cut)
            if whole is None or not whole.num_rows:
                continue
            meeting, key, component, size = (
                whole.column(c).to_numpy() for c in ("meeting", "key", "component", "size"))
            sketch = _sketches(whole, "sketch")
            after = np.searchsorted(meeting, meeting, "right") - np.arange(len(meeting)) - 1
            fill = np.cumsum(after)
            row = 0
            while row < len(key):
                stop = max(row + 1, int(np.searchsorted(fill, (fill[row - 1] if row else 0) + COMPARED, "right")))
                count = after[row:stop]
                a = np.repeat(np.arange(row, stop), count)
                b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
                apart = component[a] != component[b]
                a, b = a[apart], b[apart]
                close = near(size[a], size[b], sketch[a], sketch[b])
                a, b = a[close], b[close]
                if one_each:
                    a, first = np.unique(a, return_index=True)
                    b = b[first]
                pairs = np.unique(np.sort(np.stack([key[a], key[b]], 1), axis=1), axis=0)
                yield _rows([pairs[:, 0], pairs[:, 1]], ["a", "b"])
                row = stop

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    for batch in batches:
        if batch.num_rows:
            yield batch
    yield None


def connect(items: DataFrame, signed: DataFrame, near: Near, decide: Callable[[DataFrame], DataFrame],
            sign: Sign = iter) -> DataFrame:
    """``key`` and ``component`` (smallest key reachable) of every item that is linked to another.

    ``items`` has ``key``, ``size`` and ``sketch`` (bytes of one length), and ``signed``
    has ``key`` and ``signatures`` (packed 64-bit numbers), which is read once; rows
    with one key are one item.  Signatures that are better not stored can be made by
    ``sign`` from the batches of ``signed``, in the task that deals them out: a step of
    its own before it would take a second Python worker for each task.
    ``decide`` reduces pairs (``a``, ``b``) of keys to those that link.
    """
    sketches = store(items.groupBy("key").agg(F.first("size").alias("size"), F.first("sketch").alias("sketch")), "sketches")
    shared = _shared_signatures(signed, sign, sketches.count() // BUCKET_ITEMS + 1)

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("key").alias(name), F.col("size").alias(f"size_{name}"),
                               F.col("sketch").alias(f"sketch_{name}"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = near(batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy(),
                        _sketches(batch, "sketch_a"), _sketches(batch, "sketch_b"))
            yield _rows([batch.column(c).to_numpy()[kept] for c in ("a", "b")], ["a", "b"])

    led = (shared.where("key <> leader").select(F.col("key").alias("a"), F.col("leader").alias("b")).distinct()
           .join(side("a"), "a").join(side("b"), "b").mapInArrow(close, "a long, b long"))
    groups = connected_components(decide(store(led, "led_pairs")))
    for one_each in (True, False):
        across = store(_pairs_across(shared, groups.withColumnRenamed("node", "key"), sketches, near, one_each), "pairs_across")
        if across.isEmpty():  # then the next pass would find nothing either
            break
        found = store(decide(across), "links")
        if not found.isEmpty():
            groups = connected_components(found.unionByName(groups.toDF("a", "b")))
    return groups.withColumnRenamed("node", "key")
