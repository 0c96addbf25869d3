"""Packing token sequences of documents into training windows.

Documents come one by one and are placed at once.  What a document fills whole
windows with goes into windows of its own; its rest joins the open window for
which the sum of squares of ``counts[fill]``, the number of open windows with that
fill, grows least.  That keeps windows of all fills at hand, so that most rests
complete a window without being cut.  Windows still open at the end complete each
other with cut documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.byte_bpe import RANK_FILE, SPLIT, read_ranks
from logweave.llm.packed import slices
from logweave.llm.tables import read_table

WINDOW = 2048
END_ID = 1
# Open windows that a task holds at most; beyond, they complete each other.
OPEN_WINDOWS = 4096

# Document (id and tokens in all), first token in the document, tokens.
Doc = tuple[int | None, int]
Piece = tuple[Doc, int, np.ndarray]

PIECES = "array<struct<id:long,start:long,length:long,offset:long,doc_tokens:long>>"


class Packer:
    """Fills windows of ``size`` tokens; ``full`` holds those that are done."""

    def __init__(self, size: int):
        self.size, self.full = size, []
        self._counts = np.zeros(size + 1, dtype=np.int64)  # open windows by fill; none is empty or full
        self._open: dict[int, list[list[Piece]]] = {}
        self._inner = np.ones(size + 1, dtype=np.int64)
        self._inner[[0, size]] = 0
        self.held = 0

    def add(self, doc: Doc, tokens: np.ndarray) -> None:
        """Place one document."""
        whole = len(tokens) - len(tokens) % self.size
        self.full += [[(doc, at, tokens[at:at + self.size])] for at in range(0, whole, self.size)]
        if whole < len(tokens):
            self._place((doc, whole, tokens[whole:].copy()))
        if self.held > OPEN_WINDOWS:
            self._settle()

    def _place(self, piece: Piece) -> None:
        length = len(piece[2])
        left, joined = self._counts[:self.size - length + 1], self._counts[length:]
        # One window less with the old fill and one more with the new one, where these count.
        growth = 2 * (joined - left) + self._inner[:len(left)] + self._inner[length:]
        growth[1:][left[1:] == 0] = np.iinfo(np.int64).max
        fill = len(growth) - 1 - int(np.argmin(growth[::-1]))  # of equals the fullest
        self._put((self._take(fill) if fill else []) + [piece], fill + length)

    def _take(self, fill: int) -> list[Piece]:
        self._counts[fill] -= 1
        self.held -= 1
        return self._open[fill].pop()

    def _put(self, window: list[Piece], fill: int) -> None:
        if fill == self.size:
            self.full.append(window)
        else:
            self._counts[fill] += 1
            self.held += 1
            self._open.setdefault(fill, []).append(window)

    def _settle(self) -> None:
        """Complete the fullest open windows with pieces of the emptiest, until one is left at most."""
        fills = np.repeat(np.arange(self.size + 1), self._counts).tolist()
        windows = [self._take(fill) for fill in fills]
        low = 0
        while low < len(windows) - 1:
            window, fill = windows.pop(), fills.pop()
            while fill < self.size and low < len(windows):
                doc, start, tokens = windows[low].pop()
                moved = tokens[max(0, len(tokens) - (self.size - fill)):]
                if len(moved) < len(tokens):
                    windows[low].append((doc, start, tokens[:len(tokens) - len(moved)]))
                window.append((doc, start + len(tokens) - len(moved), moved))
                fill, fills[low] = fill + len(moved), fills[low] - len(moved)
                low += not windows[low]
            self._put(window, fill)
        for window, fill in zip(windows[low:], fills[low:]):
            self._put(window, fill)

    def close(self) -> None:
        """Finish all windows; the last is divided into powers of two, which need no padding."""
        self._settle()
        for fill in np.flatnonzero(self._counts).tolist():
            window = self._take(fill)
            while fill:
                part, room = [], 1 << fill.bit_length() - 1
                fill -= room
                while room:
                    doc, start, tokens = window.pop(0)
                    part.append((doc, start, tokens[:room]))
                    if len(tokens) > room:
                        window.insert(0, (doc, start + room, tokens[room:]))
                    room -= len(part[-1][2])
                self.full.append(part)


def pack_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
               end_id: int = END_ID) -> DataFrame:
    """Encode all texts, close each with ``end_id``, and pack them into sequences of ``window`` tokens.

    Output per sequence: ``sequence_id``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``pieces``: which document (``id``), where in it (``start``), how
    many tokens (``length``), where in the sequence (``offset``) and the document's
    tokens in all.  Only the last sequences of a task are shorter than ``window``;
    their lengths are powers of two.  A null text is empty, and has its end token
    only; rows with one id are documents of their own.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))  # one fixed vocabulary

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        packer = Packer(window)

        def sequences() -> pa.RecordBatch:
            done, packer.full = packer.full, []
            flat = [piece for sequence in done for piece in sequence]
            length = np.array([len(p[2]) for p in flat], dtype=np.int64)
            cuts = np.cumsum([0, *map(len, done)])
            upto = np.r_[0, np.cumsum(length)]
            pieces = pa.StructArray.from_arrays([
                pa.array([p[0][0] for p in flat], pa.int64()), pa.array([p[1] for p in flat], pa.int64()), pa.array(length),
                pa.array(upto[:-1] - np.repeat(upto[cuts[:-1]], np.diff(cuts))), pa.array([p[0][1] for p in flat], pa.int64())],
                names=["id", "start", "length", "offset", "doc_tokens"])
            return pa.RecordBatch.from_arrays([
                pa.array([np.concatenate([p[2] for p in s]).astype("<u4").tobytes() for s in done], pa.binary()),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pieces)], names=["ids", "pieces"])

        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                tokens = np.array([*encoding.encode_ordinary(text or ""), end_id], dtype=np.uint32)
                packer.add((doc_id, len(tokens)), tokens)
            yield sequences()
        packer.close()
        yield sequences()

    return (docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
            .mapInArrow(pack, f"ids binary, pieces {PIECES}")
            .select(F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"))


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of the ``documents`` table lies in the packed sequences.

    ``tokenizers`` is the folder of the rank file (default: ``TOKENIZER_DIR``).
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    packed = pack_texts(read_table(spark, folder, "documents"), path)
    checked = F.expr("transform(pieces, p -> struct(p, crc32(substring(ids, int(4 * p.offset + 1), int(4 * p.length))) AS crc32))")
    return packed.select("sequence_id", F.inline(checked)).select(
        F.col("p.id").alias("doc_id"), "p.start", "p.length", F.col("crc32").alias("ids_crc32"), "p.doc_tokens", "sequence_id", "p.offset")
