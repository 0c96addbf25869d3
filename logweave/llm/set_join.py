"""Near-duplicate documents: a similarity join of shingle sets with exact results.

Two sets whose Jaccard similarity reaches the threshold differ in few shingles,
at most ``k`` if no set is larger than the end of its size band.  Shingles are
dealt into more than ``k`` parts, so some parts are equal in both sets; the
content of a part is a signature.  A set emits all signatures but its lightest:
parts with few shingles agree by chance.  One extra part for every one left out
keeps the guarantee that two similar sets share an emitted signature.

Equal sets count as one from the start.  Most pairs that share a signature are
dismissed by a parity sketch, which never overstates the difference; the rest is
decided on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.linking import connect
from logweave.llm.packed import LOWER, NON_SPACE, RangeHasher, chains, mix, pack, slices, words
from logweave.llm.tables import read_table, store

PARITY_BITS = 512
SPARE_PARTS = 0.25
BAND_GROWTH = 1.5
# Similar sets lie at most one size band apart from this similarity on.
LEAST_PERCENT = 67

SET = "id long, key long, size long, parity binary, signatures binary"


def shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (hashes of ``length`` words in a row) per text, and their text numbers.

    Words are divided by ASCII white space, A-Z in lower case.  A text with
    fewer words has one shingle of them all; one without words has none.
    """
    data, starts = pack(texts)
    data = LOWER[data]
    begin, end, owner = words(data, starts, NON_SPACE)
    hashes = RangeHasher(data)(begin, end)
    found, at = chains(hashes, owner, length)
    found, owners = [found], [owner[at]]
    count = np.bincount(owner, minlength=len(texts))
    for short in range(1, length):
        few = count[owner] == short
        whole, at = chains(hashes[few], owner[few], short)
        found.append(whole)
        owners.append(owner[few][at])
    found, owners = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[new], owners[new]


def _keys(found: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """One number per set, the same for equal sets."""
    total = np.zeros(count, dtype=np.uint64)
    np.add.at(total, owner, mix(found ^ np.uint64(0xA5A5A5A5)))
    return mix(total + np.bincount(owner, minlength=count).astype(np.uint64)).view(np.int64)


def _parity(found: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Per set, whether an even or odd number of shingles fall on each bit."""
    places = owner * PARITY_BITS + (found & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    bits = np.bincount(places, minlength=count * PARITY_BITS).reshape(count, PARITY_BITS) & 1
    return np.packbits(bits.astype(np.uint8), axis=1)


def _bands(largest: int) -> np.ndarray:
    """First size of each size band, up to two beyond ``largest``."""
    starts = [1]
    while len(starts) < 3 or starts[-3] <= largest:
        starts.append(int(starts[-1] * BAND_GROWTH) + 1)
    return np.array(starts)


def signatures(found: np.ndarray, owner: np.ndarray, sizes: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures and their set numbers.

    A set takes part in its own size band, and in the next one if a similar set
    can be that large.
    """
    bands = _bands(int(sizes.max()) if len(sizes) else 1)
    own = np.searchsorted(bands, sizes, "right") - 1
    out, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in (0, 1):
        band = np.maximum(own, 0) + step
        taking = (sizes > 0) & ((step == 0) | (sizes * 100 // percent >= bands[band]))
        differ = (100 - percent) * 2 * (bands[band + 1] - 1) // (100 + percent)
        spare = (SPARE_PARTS * (differ + 1)).astype(np.int64) + 1
        parts = np.where(taking, differ + 1 + spare, 0)
        first = np.cumsum(parts) - parts
        mine = taking[owner]
        shingle, of = found[mine], owner[mine]
        part = ((shingle >> np.uint64(32)) * parts[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64) + first[of]
        content = np.zeros(parts.sum(), dtype=np.uint64)
        np.add.at(content, part, mix(shingle + np.uint64(1)))
        weight = np.bincount(part, minlength=len(content))
        set_of = np.repeat(np.arange(len(sizes)), parts)
        place = np.arange(len(content)) - first[set_of]
        content = mix(content + (place + (band[set_of] << 32)).astype(np.uint64))
        order = np.lexsort((content, weight, set_of))
        kept = order[place >= spare[set_of]]  # sorted by set, so places line up again
        out.append(content[kept])
        owners.append(set_of[kept])
    return np.concatenate(out), np.concatenate(owners)


def _describe(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Per row: id, set key and size, parity sketch and signatures."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = batch.num_rows
            found, owner = shingles(batch.column("text"), length)
            sizes = np.bincount(owner, minlength=n)
            emitted, of = signatures(found, owner, sizes, percent)
            order = np.argsort(of, kind="stable")
            cuts = np.r_[0, np.cumsum(np.bincount(of, minlength=n))]
            emitted = emitted[order]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(_keys(found, owner, n)), pa.array(sizes),
                pa.array([row.tobytes() for row in _parity(found, owner, n)], pa.binary()),
                pa.array([emitted[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                names=["id", "key", "size", "parity", "signatures"])

    return store(docs.mapInArrow(describe, SET), "sets")


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of set keys that reach the similarity, decided on the sets themselves.

    Only the texts of sets in a pair are read again, one for each set.
    """
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    holders = sets.join(wanted, "key", "left_semi").groupBy("key").agg(F.min("id").alias("id")).select("id").distinct()

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, owner = shingles(batch.column("text"), length)
            cuts = np.r_[0, np.cumsum(np.bincount(owner, minlength=batch.num_rows))].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(_keys(found, owner, batch.num_rows)),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(found.view(np.int64)))], names=["key", "members"])

    full = store(docs.join(holders, "id", "left_semi").select("text").mapInArrow(members, "key long, members array<long>")
                 .dropDuplicates(["key"]), "set_members")
    both = pairs.join(full.select(F.col("key").alias("a"), F.col("members").alias("of_a")), "a").join(
        full.select(F.col("key").alias("b"), F.col("members").alias("of_b")), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5,
                   percent: int = 80) -> DataFrame:
    """Groups of documents connected by similarity of their shingle sets.

    Two documents link when the Jaccard similarity of their sets of
    ``length``-word shingles is ``percent`` / 100 or more; ``percent`` must be at least
    ``LEAST_PERCENT``.  Output per input row:
    the id, ``n_shingles`` and ``component_id``, the smallest id reachable by
    links.  A text without words, or null, links with nothing and is its own
    component.  A null id counts as the smallest bigint in between and is null
    again in the result.  Sets are told apart by 64-bit hashes.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"sets less than {LEAST_PERCENT} percent similar can't be joined")
    lowest = F.lit(-(1 << 63)).cast("long")
    docs = docs.select(F.coalesce(docs[id_col].cast("long"), lowest).alias("id"), docs[text_col].alias("text"))
    sets = _describe(docs, length, percent)
    filled = sets.where("size > 0")

    def near(size_a: np.ndarray, size_b: np.ndarray, parity_a: np.ndarray, parity_b: np.ndarray) -> np.ndarray:
        differ = np.bitwise_count(parity_a ^ parity_b).sum(axis=1, dtype=np.int64)
        return (100 + percent) * differ <= (100 - percent) * (size_a + size_b)

    groups = connect(filled.select("key", "size", F.col("parity").alias("sketch")), filled.select("key", "signatures"), near,
                     lambda pairs: _linked(pairs, sets, docs, length, percent))

    # A set's smallest id first, then the smallest of its component.
    first = filled.groupBy("key").agg(F.min("id").alias("id")).join(groups, "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    lowest_id = store(first.join(first.groupBy("component").agg(F.min("id").alias("component_id")), "component")
                      .select("key", "component_id"), "component_ids")
    named = filled.join(lowest_id, "key").select("id", "size", "component_id").unionByName(
        sets.where("size = 0").select("id", "size", F.col("id").alias("component_id")))
    return named.select(F.nullif("id", lowest).alias(id_col), F.col("size").alias("n_shingles"),
                        F.nullif("component_id", lowest).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups in the ``documents`` table by 4-word shingles at a similarity of 0.85."""
    return similar_groups(read_table(spark, folder, "documents"), length=4, percent=85)
