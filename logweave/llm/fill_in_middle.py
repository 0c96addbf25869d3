"""Fill-in-the-middle training texts: a text's middle is moved to its end.

Cuts are places between code points, found in the UTF-8 bytes eight at a time.
A byte ends a code point if the next one begins another, which shifts and masks
on 64-bit words mark for all bytes at once.  Counts of marks per word lead to
the word that holds a cut; one multiplication then sums up the marks inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.packed import pack, slices
from logweave.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_TOPS = np.uint64(0x8080808080808080)
_ONES = np.uint64(0x0101010101010101)


class CodePoints:
    """Counts and places of code points in UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        # A last byte of padding begins a code point, so the text's last one ends.
        words = np.zeros(len(data) // 8 + 1, dtype="<u8")
        words.view(np.uint8)[:len(data)] = data
        begins = ~(words & ~(words << np.uint64(1))) & _TOPS  # all but 10xxxxxx
        self._ends = begins >> np.uint64(8)
        self._ends[:-1] |= begins[1:] << np.uint64(56)
        self._before = np.r_[0, np.cumsum(np.bitwise_count(self._ends), dtype=np.int64)]

    def count(self, place: np.ndarray) -> np.ndarray:
        """How many code points end before each byte number."""
        word, rest = place >> 3, (place & 7).astype(np.uint64)
        below = (np.uint64(1) << (rest * np.uint64(8))) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._ends[word] & below)

    def place(self, count: np.ndarray) -> np.ndarray:
        """The byte number after the first ``count`` code points."""
        word = np.maximum(np.searchsorted(self._before, count) - 1, 0)
        wanted = (count - self._before[word]).astype(np.uint64)
        upto = (self._ends[word] >> np.uint64(7)) * _ONES  # byte k: marks in bytes 0 to k
        reached = ((upto | _TOPS) - wanted * _ONES) & _TOPS
        return np.where(count > 0, word * 8 + 9 - np.bitwise_count(reached), 0)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange ``percent`` of the texts, of these ``suffix_first_percent`` with the suffix first.

    Output per row: the id, ``n`` (code points), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  Forms: ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) and ``plain`` (the text as it was, also if it
    is empty, null or holds a marker; the two lengths are null).  Form and cuts
    follow from the seed and the id alone, so rows with one id and equal texts get
    equal outputs; a null id counts as an empty text.
    """
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, starts = pack(batch.column("text"))
            points = CodePoints(data)
            first = points.count(starts)
            n = np.diff(first)
            draws = np.frombuffer(pack(batch.column("draws"))[0].tobytes(), dtype=">u4").reshape(-1, 8)[:, :4].astype(np.int64)
            cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
            at = points.place(first[:-1, None] + cuts)
            whole, forms, out = data.tobytes(), [], []
            for start, end, (a, b), (moved, order) in zip(starts[:-1], starts[1:], at, draws[:, 2:] % 100):
                text = whole[start:end]
                if not text or moved >= percent or any(m in text for m in markers):
                    forms.append("plain")
                    out.append(text)
                    continue
                prefix, middle, suffix = markers[0] + whole[start:a], markers[2] + whole[a:b], markers[1] + whole[b:end]
                forms.append("spm" if order < suffix_first_percent else "psm")
                out.append((suffix + prefix if forms[-1] == "spm" else prefix + suffix) + middle)
            plain = np.array([f == "plain" for f in forms], dtype=bool)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(n), pa.array(forms, pa.string()), pa.array(cuts[:, 0], mask=plain),
                pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(out, pa.binary())],
                names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    doc_id = docs[id_col].cast("long")
    draws = F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256))
    return (docs.select(doc_id.alias("id"), docs[text_col].alias("text"), draws.alias("draws"))
            .mapInArrow(rearrange, "id long, n long, form string, prefix_chars long, middle_chars long, output binary")
            .withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", id_col))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``.

    A rearranged text held no marker, so its output has exactly three.
    """
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ``documents`` table's rearranged texts and of what is rebuilt from them."""
    out = fill_in_middle(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
