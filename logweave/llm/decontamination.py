"""Benchmark passages in training texts, found through a positional inverted index.

The index is cut by documents into segments of a few megabytes.  A segment
lists, for every word, the places where it occurs, so it answers phrase queries
by itself: the places of a phrase's rarest word are shifted to where the phrase
would start, and the lists of the other words, rarest first, narrow them down.
Queries go to the segments in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.packed import ALNUM, LOWER, RangeHasher, pack, slices, words
from logweave.llm.tables import read_table, store

WINDOW = 13
CONTAMINATED_SHARE = 20
# Empty places between two documents of a segment; the widest slack of a proximity search.
GAP = 64
BLOCK_WORDS = 1 << 20
CANDIDATES = 1 << 21

SEGMENT = ("segment long, ids array<long>, lengths array<int>, terms binary, counts binary, places binary")
HIT = "segment long, document int, spans array<struct<start:int,end:int>>, items array<string>"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and each word's text number.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    """
    data, starts = pack(texts)
    data = LOWER[data]
    begin, end, owner = words(data, starts, ALNUM)
    return RangeHasher(data)(begin, end), owner


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all ``docs``, one row per segment, written to the shared folder.

    A null text has no words.  Every row is a document of its own, even if ids repeat.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            terms, owner = terms_of(batch.column("text"))
            places = (np.arange(len(terms)) + (owner + 1) * GAP).astype(np.int32)
            order = np.argsort(terms, kind="stable")
            distinct, counts = np.unique(terms[order], return_counts=True)
            lengths = np.bincount(owner, minlength=batch.num_rows).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column("row")[0].as_py()], pa.int64()),
                pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int32())),
                *(pa.array([x.tobytes()], pa.binary())
                  for x in (distinct, counts.astype(np.int32), places[order]))],
                names=["segment", "ids", "lengths", "terms", "counts", "places"])

    return store(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                             F.col(text_col).alias("text")).mapInArrow(segments, SEGMENT), "word_index")


def _occurrences(terms: np.ndarray, counts: np.ndarray, places: np.ndarray, phrases: np.ndarray,
                 slack: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the phrases (rows of term hashes) found, and where each starts."""
    at = np.searchsorted(terms, phrases)
    at[at == len(terms)] = 0
    known = np.flatnonzero((terms[at] == phrases).all(axis=1)) if len(terms) else np.zeros(0, np.int64)
    at = at[known]
    order = np.argsort(counts[at], axis=1, kind="stable")
    first = np.cumsum(counts, dtype=np.int64) - counts
    # One sorted list of (term, place) pairs stands for all lists.
    listed = (np.repeat(np.arange(len(terms)), counts) << 32) | places
    rarest = np.take_along_axis(at, order[:, :1], 1)[:, 0]
    fill = np.cumsum(counts[rarest], dtype=np.int64)
    row = 0
    while row < len(known):
        stop = max(row + 1, int(np.searchsorted(fill, (fill[row - 1] if row else 0) + CANDIDATES, "right")))
        part = np.arange(row, stop)
        size = counts[rarest[part]]
        phrase = np.repeat(part, size)
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        start = places[first[rarest[phrase]] + inside].astype(np.int64) - order[phrase, 0]
        for k in range(1, phrases.shape[1]):
            offset = order[phrase, k]
            wanted = (at[phrase, offset] << 32) | (start + offset)
            near = np.searchsorted(listed, wanted - slack)
            kept = near < len(listed)
            kept[kept] = listed[near[kept]] <= wanted[kept] + slack
            phrase, start = phrase[kept], start[kept]
        yield known[phrase], start
        row = stop


def _merged(start: np.ndarray, end: np.ndarray) -> list[dict[str, int]]:
    """Ranges sorted by start, with touching ones joined."""
    reach = np.maximum.accumulate(end)
    cut = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
    return [{"start": int(a), "end": int(b)} for a, b in zip(start[cut], reach[np.r_[cut[1:], len(end)] - 1])]


def search_index(index: DataFrame, phrases: list[tuple[str, np.ndarray]], slack: int = 0) -> DataFrame:
    """Documents that hold any of ``phrases`` (item, hashes of its words in order).

    With ``slack`` 0 a phrase must occur word for word; otherwise every word may
    stand up to ``slack`` (at most ``GAP``) places from where the phrase has it.
    Output per document with a hit: its segment and number there, the word
    ranges covered, and the items.  The phrases are sent to every executor: keep
    them to a block.
    """
    if slack > GAP:
        raise ValueError(f"slack is at most {GAP}")
    by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for length in sorted({len(p) for _, p in phrases}):
        same = [(item, p) for item, p in phrases if len(p) == length]
        by_length[length] = (np.array([item for item, _ in same], dtype=object), np.stack([p for _, p in same]))
    block = index.sparkSession.sparkContext.broadcast(by_length)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                column = {c: batch.column(c)[row] for c in ("terms", "counts", "places", "lengths")}
                terms = np.frombuffer(column["terms"].as_py(), dtype=np.uint64)
                counts = np.frombuffer(column["counts"].as_py(), dtype=np.int32)
                places = np.frombuffer(column["places"].as_py(), dtype=np.int32)
                lengths = column["lengths"].values.to_numpy()
                begins = np.cumsum(lengths) - lengths + (np.arange(len(lengths)) + 1) * GAP
                items, start, end = [], [], []
                for length, (names, hashes) in block.value.items():
                    for phrase, at in _occurrences(terms, counts, places, hashes, slack):
                        items.append(names[phrase])
                        start.append(at)
                        end.append(at + length)
                if not sum(map(len, start)):
                    continue
                items, start, end = map(np.concatenate, (items, start, end))
                order = np.argsort(start, kind="stable")
                items, start, end = items[order], start[order], end[order]
                # A phrase may be placed as if it began up to ``slack`` words before its document.
                owner = np.searchsorted(begins, start + slack, "right") - 1
                start, end = np.maximum(start - begins[owner], 0), np.minimum(end - begins[owner], lengths[owner])
                cuts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1], True])
                hits = [(int(owner[a]), _merged(start[a:b], end[a:b]),
                         sorted(set(items[a:b]))) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column("segment")[row].as_py()] * len(hits), pa.int64()),
                    pa.array([h[0] for h in hits], pa.int32()),
                    pa.array([h[1] for h in hits], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array([h[2] for h in hits], pa.list_(pa.string()))],
                    names=["segment", "document", "spans", "items"])

    return index.select("segment", "lengths", "terms", "counts", "places").mapInArrow(search, HIT)


def _phrase_blocks(items: DataFrame, item_col: str, text_col: str,
                   window: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """All windows of all items, in lists of about ``BLOCK_WORDS`` words."""
    block, size = [], 0
    for row in items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), text_col).toLocalIterator():
        hashes, _ = terms_of(pa.array([row[1]], pa.string()))
        for k in range(max(1, len(hashes) - window + 1) if len(hashes) else 0):
            block.append((row[0], hashes[k:k + window]))
            size += window
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    if block:
        yield block


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                       slack: int = 0) -> DataFrame:
    """How much of each document occurs in ``items``.

    An item matches where ``window`` of its words in a row occur (all of them,
    if it has fewer); without words it matches nothing.  Output per input row:
    the id, ``n_words``, ``n_hit`` (words inside any match), ``items`` (ids as
    sorted strings; a null id is empty) and ``spans`` (matched word ranges).
    """
    index = build_index(docs, id_col, text_col)
    hits = index.sparkSession.createDataFrame([], HIT)
    for block in _phrase_blocks(items, item_col, item_text_col, window):
        hits = hits.unionByName(search_index(index, block, slack))
    spans = F.sort_array(F.flatten(F.collect_list("spans")))
    covered = hits.groupBy("segment", "document").agg(
        spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    hit_words = F.aggregate(
        "spans", F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n")),
        lambda acc, s: F.struct(F.greatest(acc["to"], s["end"]).alias("to"),
                                (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["to"], s["start"]))).alias("n")),
        lambda acc: acc["n"])
    rows = index.select("segment", F.posexplode(F.arrays_zip("ids", "lengths")).alias("document", "doc"))
    return rows.join(covered, ["segment", "document"], "left").select(
        F.col("doc.ids").alias(id_col), F.col("doc.lengths").cast("long").alias("n_words"),
        F.coalesce(hit_words, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))


def contaminated() -> F.Column:
    """Whether a twentieth or more of a document's words are matched."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_SHARE >= F.col("n_words"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of ``documents`` that occur in 13-word windows of ``benchmark``."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "spans")
