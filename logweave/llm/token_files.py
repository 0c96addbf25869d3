"""Token ids of a corpus in one sequence, with compressed document boundaries.

Documents are laid end to end in ascending id order.  The sequence is stored in
blocks, each a row of a Parquet table: the ids as fixed-width little-endian
integers, and where the documents end in Elias-Fano form.  That form splits a
position into low bits, kept as they are, and high bits, kept as gaps in a bit
string: about two bits and a logarithm per document instead of 64.  ``Select``
finds the n-th boundary from a sparse table of counts.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm.packed import gather, slices
from logweave.llm.tables import read_table, store

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 20
REMEMBERED = 500_000
SELECT_EVERY = 256
JOINED_WORDS = 1000

BLOCK = ("part int, block int, doc_ids array<long>, n_ids long, width int, ids binary, "
         "low_bits int, low binary, high binary")


class Select:
    """Non-decreasing numbers in Elias-Fano form, read one at a time or all at once."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits = count, low_bits
        self._low = np.frombuffer(low, dtype=np.uint8)
        self._high = np.frombuffer(high, dtype=np.uint8)
        ones = np.bitwise_count(self._high).astype(np.int64)
        # Set bits before every SELECT_EVERY-th byte.
        self._before = np.r_[0, np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), SELECT_EVERY)))] if count else []

    @staticmethod
    def encode(numbers: np.ndarray) -> tuple[int, bytes, bytes]:
        """``low_bits``, ``low`` and ``high`` for non-decreasing numbers from 0."""
        count = len(numbers)
        low_bits = max(0, int(numbers[-1]) // count).bit_length() - 1 if count else 0
        low_bits = max(0, low_bits)
        low = (numbers[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((int(numbers[-1]) >> low_bits) + count if count else 0, dtype=np.uint8)
        high[(numbers >> low_bits) + np.arange(count)] = 1
        return (low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                np.packbits(high, bitorder="little").tobytes())

    def __getitem__(self, k: int) -> int:
        """The ``k``-th number."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        group = int(np.searchsorted(self._before, k, "right")) - 1
        part = self._high[group * SELECT_EVERY:(group + 1) * SELECT_EVERY]
        at = np.flatnonzero(np.unpackbits(part, bitorder="little"))[k - self._before[group]]
        return ((group * SELECT_EVERY * 8 + int(at) - k) << self.low_bits) | int(self._lows(k, k + 1)[0])

    def all(self) -> np.ndarray:
        """All numbers."""
        at = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        return ((at - np.arange(self.count)) << self.low_bits) | self._lows(0, self.count)

    def _lows(self, start: int, end: int) -> np.ndarray:
        first, last = start * self.low_bits, end * self.low_bits
        bits = np.unpackbits(self._low[first // 8:-(-last // 8)], bitorder="little")[first % 8:][:last - first]
        return bits.reshape(end - start, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))


class WordEncoder:
    """Packed ids of whole texts, where every distinct word goes through the tokenizer once.

    For vocabularies that drop white space, so that no token depends on two
    words, and that treat upper case like lower case and letters apart from
    punctuation.  Ids are little-endian integers of ``width`` bytes.  ``known``
    holds the words met so far, for encoders that follow one another.
    """

    def __init__(self, tokenizer: Tokenizer, known: dict[str, bytes]):
        self._tokenizer = tokenizer
        self._tokenizer.encode_special_tokens = True
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._model, self._code = tokenizer.model, "H" if self.width == 2 else "I"
        self._known = known

    def __call__(self, texts: pa.Array) -> list[bytes]:
        # Rarer kinds of white space stay inside a word for the tokenizer to judge.
        for space in "\n\t":
            texts = pc.replace_substring(texts, space, " ")
        split = pc.split_pattern(texts.fill_null(""), " ")
        every = split.flatten().dictionary_encode()
        words, known = every.dictionary.to_numpy(zero_copy_only=False).tolist(), self._known
        if len(known) >= REMEMBERED:
            again = {word: known[word] for word in words if word in known}
            known.clear()
            known.update(again)
        self._learn([word for word in words if word not in known])
        cuts = split.offsets.to_numpy()
        data, at = gather([known[word] for word in words], every.indices, cuts - cuts[0])
        packed, at = data.tobytes(), at.tolist()
        return [packed[a:b] for a, b in zip(at, at[1:])]

    def _learn(self, words: list[str]) -> None:
        """Encode words by their stems, without the punctuation at their ends."""
        pieces = []
        for word in words:
            stem = word.rstrip(punctuation)
            # Other signs stay with the punctuation, also one that lower case brings ("İ").
            if stem and not stem[-1].lower()[-1].isalnum():
                stem = word
            pieces.append((stem.lower() if stem.isascii() else stem, word[len(stem):]))
        # Stems and punctuation are words too, and may have been met before.
        known = self._known
        parts = []
        for part in set().union(*pieces):
            if part in known:
                continue
            if part.isascii() and part.isalpha():  # nothing to normalise or to split
                ids = [token.id for token in self._model.tokenize(part)]
                known[part] = array(self._code, ids).tobytes()
            else:
                parts.append(part)
        for first in range(0, len(parts), JOINED_WORDS):
            self._encode(parts[first:first + JOINED_WORDS])
        known.update((word, known[stem] + known[rest]) for word, (stem, rest) in zip(words, pieces))

    def _encode(self, parts: list[str]) -> None:
        """Encode ``parts`` as one text, which is cut again where each part ends."""
        encoding = self._tokenizer.encode(" ".join(parts), add_special_tokens=False)
        starts = np.fromiter((start for start, _ in encoding.offsets), np.int64)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64) + 1)
        ids = np.array(encoding.ids, dtype=f"<u{self.width}").tobytes()
        cuts = (np.r_[0, np.searchsorted(starts, ends)] * self.width).tolist()
        self._known.update((part, ids[a:b]) for part, a, b in zip(parts, cuts, cuts[1:]))


def write_token_table(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> DataFrame:
    """Encode all texts, close each with ``end_id`` and store the sequence in blocks.

    Order: ascending id, null ids first, rows with one id by their text.  A null
    text is empty.  Only texts are shuffled, by id ranges; a block holds about
    ``BLOCK_IDS`` ids or one document.
    """
    # One fixed vocabulary and no words yet.  A Python worker loads them once, so
    # the words that one of its tasks has met also serve the next.
    encoder = docs.sparkSession.sparkContext.broadcast((Tokenizer.from_file(tokenizer_file), {}))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        encode = WordEncoder(*encoder.value)
        doc_ids: list[int | None] = []
        parts: list[bytes] = []
        width = encode.width
        end = end_id.to_bytes(width, "little")
        size = number = 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(p) // width for p in parts])
            low_bits, low, high = Select.encode(ends)
            values = [part, number, doc_ids, int(ends[-1]), width, b"".join(parts), low_bits, low, high]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, (
                    pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary(),
                    pa.int32(), pa.binary(), pa.binary()))],
                names=["part", "block", "doc_ids", "n_ids", "width", "ids", "low_bits", "low", "high"])

        for batch in slices(batches, "text"):
            part = batch.column("part")[0].as_py()
            for doc_id, ids in zip(batch.column("id").to_pylist(), encode(batch.column("text"))):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(parts[-1]) // width
                if size >= BLOCK_IDS:
                    yield block()
                    doc_ids, parts, size, number = [], [], 0, number + 1
        if parts:
            yield block()

    ordered = (docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text")
               .withColumn("part", F.spark_partition_id()))
    return store(ordered.mapInArrow(pack_blocks, BLOCK), "token_blocks")


def read_token_table(blocks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document of a stored table: id, ``start`` in the sequence, ``n_tokens``, and ``ids_crc32``.

    The checksum is that of the ids as little-endian 32-bit integers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = np.frombuffer(row["ids"], dtype=f"<u{row['width']}").astype("<u4")
                ends = Select(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"]).all()
                starts = np.r_[0, ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(ends - starts),
                    pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64())],
                    names=["id", "start", "n_tokens", "ids_crc32"])

    # Running totals in two steps: within a part, and over the parts' sums.
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn(
        "first", F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    before = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("inside")).join(
        parts.select("part", F.coalesce("first", F.lit(0)).alias("first")), "part").select(
        "part", "block", (F.col("first") + F.col("inside")).alias("before"))
    return (blocks.join(before, ["part", "block"])
            .select("doc_ids", "before", "width", "ids", "low_bits", "low", "high")
            .mapInArrow(documents, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col))


def tokenize_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of the ``documents`` table and list the documents read back from the files.

    ``tokenizers`` is the folder of the tokenizer file (default: ``TOKENIZER_DIR``).
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return read_token_table(write_token_table(read_table(spark, folder, "documents"), path))
