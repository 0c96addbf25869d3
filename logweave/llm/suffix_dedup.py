"""Removing long byte strings that occur more than once in a corpus.

A string of ``length`` bytes that occurs twice holds the same *anchor* both
times: the 64-byte piece with the smallest hash inside it.  So the windows of
the corpus fall into classes by anchor, and repeats can be looked for in each
class alone.  Neighbouring windows with one anchor form a *passage*.

* A passage that occurs twice as a whole is repeated; a class with a single
  passage that occurs once holds no repeats.  Both follow from counts.
* For the rest, one copy of each passage goes to the task of its class.  There
  a Burrows-Wheeler transform is searched backwards, breadth first: the
  intervals of all strings of one length give those of the next length, and
  where an interval ends, neighbouring suffixes share no more than that.  The
  search stops at ``length``; suffixes not parted by then share a window.

A class too large for one task is cut again by longer anchors, up to whole
windows, which need no search at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.packed import RangeHasher, pack, slices
from logweave.llm.tables import read_table, store

LENGTH = 400
ANCHOR = 64
# Passages searched at once; sorting them jumps about in several numbers a byte.
BLOCK_BYTES = 512 << 10
CLASS_BYTES = 8 << 20
_END = 255  # never a byte of UTF-8


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` bytes or more.

    Each sort ranks them by longer beginnings.  The next one joins the ranks of as
    many beginnings in a row as fit one number.
    """
    n = len(text)
    bits = n.bit_length()
    joined = 64 // bits
    padded = np.zeros(n + 8, dtype=np.uint64)
    padded[:n] = text
    key = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + n]
    compared = 8
    while True:
        order = np.argsort(key)
        if compared >= depth:
            return order
        ranked = key[order]
        rank = np.zeros(n + (joined - 1) * compared, dtype=np.uint64)
        rank[order] = np.cumsum(np.r_[True, ranked[1:] != ranked[:-1]])
        if rank[order[-1]] == n:
            return order
        key = rank[:n].copy()
        for k in range(1, joined):
            key <<= np.uint64(bits)
            key |= rank[k * compared:k * compared + n]
        compared *= joined


def _parted(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in ``order``, whether it shares fewer than ``length`` bytes with the one before.

    An interval stands for all suffixes that begin with one string.  Putting a
    byte before the string leads to another interval, which starts after all
    suffixes with smaller bytes and keeps the order.  An interval's end is the
    first place where common prefixes get as short as its string; an interval
    whose end is known already brings nothing new and is dropped.

    Repeated text gives the transform long runs of one byte, so intervals are
    gone through run by run.
    """
    n = len(text)
    before = text[order - 1]  # the transform; the first suffix wraps around to the end mark
    by_byte = np.argsort(before, kind="stable")
    moved = np.empty(n, dtype=np.int64)
    moved[by_byte] = np.arange(n)
    run_start = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
    run_end = np.r_[run_start[1:], n]
    run_byte = before[run_start]
    run = np.repeat(np.arange(len(run_start)), run_end - run_start)

    parted = np.zeros(n + 1, dtype=bool)
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        first, last = run[low], run[high - 1]
        plain = first == last
        new_low, new_high = [moved[low[plain]]], [moved[high[plain] - 1] + 1]
        if not plain.all():  # several bytes stand before: one interval for each
            low, high, first, last = (x[~plain] for x in (low, high, first, last))
            runs = last - first + 1
            owner = np.repeat(np.arange(len(low)), runs)
            at = np.arange(len(owner)) + (first - np.cumsum(runs) + runs)[owner]
            key = (owner << 8) | run_byte[at]
            sort = np.argsort(key, kind="stable")
            cut = np.flatnonzero(np.r_[True, np.diff(key[sort]) != 0, True])
            head, tail = sort[cut[:-1]], sort[cut[1:] - 1]
            new_low.append(moved[np.maximum(run_start[at[head]], low[owner[head]])])
            new_high.append(moved[np.minimum(run_end[at[tail]], high[owner[tail]]) - 1] + 1)
        low, high = np.concatenate(new_low), np.concatenate(new_high)
        new = ~parted[high]
        parted[high[new]] = True
        low, high = low[new], high[new]
        if not len(low):
            break
    return parted[:n]


def repeated_starts(texts: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each text (at least ``length`` bytes), which windows occur again in any of the texts."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    joined = np.full(ends[-1], _END, dtype=np.uint8)
    starts = ends - [len(t) + 1 for t in texts]
    for start, text in zip(starts, texts):
        joined[start:start + len(text)] = text
    order = _suffix_order(joined, length)
    shared = ~_parted(joined, order, length)
    shared[:-1] |= shared[1:]
    found = np.empty(len(joined), dtype=bool)
    found[order] = shared
    return [found[start:start + len(text) - length + 1] for start, text in zip(starts, texts)]


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    n = len(values)
    if n < width:
        return values[:0]
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n - width + 1], left[width - 1:n])


def passages(data: np.ndarray, starts: np.ndarray, length: int, anchor: int) -> dict[str, np.ndarray]:
    """Passages of all texts: text number, first window, end (bytes in the text), anchor and content hash.

    Every window of ``length`` bytes lies in exactly one passage.
    """
    hasher = RangeHasher(data)
    hashes = hasher.every(anchor)
    # The leftmost of equal hashes wins: the position fills the low bits.
    least = _least_in_window((hashes >> np.uint64(28) << np.uint64(28)) | np.arange(len(hashes), dtype=np.uint64),
                             length - anchor + 1)
    window = np.arange(len(least))
    owner = np.searchsorted(starts, window, "right") - 1
    inside = starts[owner + 1] - window >= length
    window, owner = window[inside], owner[inside]
    at = (least[inside] & np.uint64((1 << 28) - 1)).astype(np.int64)
    if not len(window):
        return {c: np.zeros(0, np.int64) for c in ("text", "start", "end", "anchor", "content")}
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])])
    begin, end = window[first], window[np.r_[first[1:], len(window)] - 1] + length
    text = owner[first]
    return {"text": text, "start": begin - starts[text], "end": end - starts[text],
            "anchor": hashes[at[first]].view(np.int64), "content": hasher(begin, end).view(np.int64)}


def _find_passages(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Passages of the binary column ``text``, under the texts' ``row`` number."""
    names = ["row", "start", "end", "anchor", "content"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = passages(*pack(batch.column("text")), length, anchor)
            columns = [batch.column("row").to_numpy()[found["text"]], found["start"].astype(np.int32),
                       found["end"].astype(np.int32), found["anchor"], found["content"]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return texts.select("row", "text").mapInArrow(
        find, "row long, start int, end int, anchor long, content long")


def _cut_out(passage: DataFrame, texts: DataFrame) -> DataFrame:
    """The bytes of passages (row, start, end), with their other columns."""
    spans = passage.groupBy("row").agg(F.collect_list(F.struct(
        "anchor", "content", "start", "end", "known", "large")).alias("spans"))
    return spans.join(texts, "row").select("text", F.explode("spans").alias("s")).select(
        "s.anchor", "s.content", "s.known", "s.large", F.expr("substring(text, s.start + 1, s.end - s.start)").alias("text"))


def _count_windows(large: DataFrame, length: int) -> DataFrame:
    """As :func:`_search_classes`, for passages of classes too large for a task.

    Each window is its own anchor here, so counting equal windows decides.
    """
    texts = large.select(F.xxhash64("anchor", "content").alias("row"), "text", "anchor", "content", "known")
    windows = store(_find_passages(texts, length, length), "large_class_windows")
    again = windows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    return (windows.join(again, "anchor").groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))
            .join(texts.where("not known").select("row", "anchor", "content"), "row")
            .select("anchor", "content", "stretches"))


def _search_classes(classes: DataFrame, length: int) -> DataFrame:
    """Repeated stretches (start, end) of each passage, found among the passages of its class."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bool, np.ndarray]] = []
        size = 0

        def found() -> pa.RecordBatch:
            marks = repeated_starts([h[3] for h in held], length)
            out = []
            for (anchor, content, known, _), mark in zip(held, marks):
                if not known and mark.any():
                    edge = np.flatnonzero(np.diff(np.r_[False, mark, False].astype(np.int8)))
                    out.append((anchor, content, [{"start": int(a), "end": int(b) + length - 1}
                                                  for a, b in zip(edge[::2], edge[1::2])]))
            columns = list(zip(*out)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                               pa.array(columns[2], kind)], names=["anchor", "content", "stretches"])

        for batch in batches:
            data, starts = pack(batch.column("text"))
            for k, row in enumerate(zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "known")))):
                if size >= BLOCK_BYTES and row[0] != held[-1][0]:  # classes stay whole
                    yield found()
                    held, size = [], 0
                held.append((*row, data[starts[k]:starts[k + 1]].copy()))
                size += len(held[-1][3])
        if held:
            yield found()

    return (classes.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(search, "anchor long, content long, stretches array<struct<start:int,end:int>>"))


def repeated_stretches(texts: DataFrame, length: int) -> DataFrame:
    """Per text (``row``), byte ranges covered by strings of ``length`` bytes that occur again anywhere.

    ``texts`` has a unique bigint ``row`` and binary ``text`` without nulls.
    """
    found = store(_find_passages(texts, length, min(ANCHOR, length)), "passages")
    width = F.col("one.end") - F.col("one.start")
    distinct = store(found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start", "end")).alias("one")), "distinct_passages")
    classes = store(distinct.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("passages"), F.min("n").alias("rarest"), F.sum(width.cast("long")).alias("bytes"))
        .where("passages > 1 and rarest = 1"), "passage_classes")
    unclear = distinct.join(classes, "anchor").select(
        "anchor", "content", "one.row", "one.start", "one.end", (F.col("n") > 1).alias("known"),
        (F.col("bytes") > CLASS_BYTES).alias("large"))
    unclear = store(_cut_out(unclear, texts), "unclear_passages")
    partly = _search_classes(unclear.where("not large"), length).unionByName(
        _count_windows(unclear.where("large"), length))
    whole = distinct.where("n > 1").select("anchor", "content", F.array(F.struct(
        F.lit(0).alias("start"), width.alias("end"))).alias("stretches"))
    repeated = store(whole.unionByName(partly), "repeated_passages")
    return found.join(repeated, ["anchor", "content"]).select(
        "row", F.explode(F.transform("stretches", lambda s: F.struct(
            (F.col("start") + s["start"]).alias("start"), (F.col("start") + s["end"]).alias("end")))).alias("stretch"))


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = LENGTH) -> DataFrame:
    """Take every byte out of the texts that lies in a repeated string of ``length`` bytes.

    Strings are compared as they stand in the input, overlaps included, and
    never cross texts.  Output per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (longest removed runs) and ``kept`` (the remaining bytes; they
    may cut a character).  A null text is empty.  ``docs`` must give the same
    rows in the same order whenever it is read, as a table of files does.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    removed = repeated_stretches(texts.select("row", "text"), length).groupBy("row").agg(
        F.sort_array(F.collect_set("stretch")).alias("stretches"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, stretches in zip(batch.column("text").to_pylist(), batch.column("stretches").to_pylist()):
                kept, at, gone, runs = [], 0, 0, 0
                for stretch in stretches or []:
                    if stretch["start"] > at or not runs:
                        kept.append(text[at:stretch["start"]])
                        at, runs = stretch["start"], runs + 1
                    gone += max(0, stretch["end"] - at)
                    at = max(at, stretch["end"])
                out.append((len(text), gone, runs, b"".join([*kept, text[at:]])))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(removed, "row", "left").select("id", "text", "stretches").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def deduplicate_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of the ``documents`` table without repeated strings of 400 bytes."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
