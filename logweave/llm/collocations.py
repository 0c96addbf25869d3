"""Phrases whose words stand together more often than chance, counted exactly.

Texts are dealt into shards, and each shard gets an index of its words: the
Burrows-Wheeler transform, that is the word before each suffix, with suffixes
sorted by their first ``LONGEST`` words.  Suffixes that begin with one phrase are an
interval of that order; its width is how often the phrase occurs.  Putting a word
before all phrases of one length gives the intervals of the next.  Each lies inside
the interval of the phrase without its last word and came from that of the phrase
without its first, so a phrase is known with its extensions on both sides.

Counts are summed across shards in three passes: words, pairs of frequent words, and
longer phrases in which every pair is frequent.  No other phrase can be frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.membership import PLACES, bitmap_of, maybe_in
from logweave.llm.packed import LOWER, RangeHasher, mix, pack, slices, words
from logweave.llm.tables import read_table, store

LONGEST = 5
LEAST_COUNT = 100
REPORTED = 2000
NO_LANGUAGE = "und"
# Text of one shard, and of what is hashed at once.
SHARD_BYTES = 8 << 20
HASHED_BYTES = 1 << 20
# Phrases of a shard that are hashed and handed on at once.
PHRASES_AT_ONCE = 1 << 16
# A task gets one shard or so, unless there are more shards than tasks at most.
MOST_TASKS = 20_000
# Frequent phrases that a bitmap of fixed size tells from most others.
MOST_MARKED = PLACES // 8

# Everything but space, tab, and what ends a piece of text.
WORD = np.ones(256, dtype=bool)
BREAK = np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?", *range(10, 14)]] = True
WORD[[9, 32, *np.flatnonzero(BREAK)]] = False

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class PhraseIndex:
    """The phrases of one shard, from the transform of its numbered words.

    Word 0 stands between pieces of text and is part of no phrase.
    """

    def __init__(self, before: np.ndarray, keys: np.ndarray):
        self._keys = keys
        # Suffixes sorted by the word before them are the suffixes that begin with that word.
        packed = np.sort((before.astype(np.int64) << 32) | np.arange(len(before)))
        self._next = packed.astype(np.int32)  # where each suffix goes on after its first word
        self._first = (packed >> 32).astype(np.int32)

    @staticmethod
    def transform(numbers: np.ndarray) -> np.ndarray:
        """The word before each suffix of ``numbers``, suffixes sorted by ``LONGEST`` words."""
        n, bits = len(numbers), max(1, int(numbers.max()).bit_length()) if len(numbers) else 1
        compared = min(LONGEST, 63 // bits)
        key = np.zeros(n, dtype=np.int64)
        for k in range(compared):
            key <<= bits
            key[:n - k] |= numbers[k:]
        while True:
            order = np.argsort(key)
            if compared >= LONGEST:
                return numbers[order - 1]
            ranked = key[order]
            rank = np.zeros(n + compared, dtype=np.int64)
            rank[order] = np.cumsum(np.r_[True, ranked[1:] != ranked[:-1]])
            key = (rank[:n] << 32) | rank[compared:]
            compared *= 2

    def intervals(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length from 1: where intervals start, their widths, and the numbers of two shorter phrases.

        These are the phrases without the last and without the first word, as numbers
        of the intervals of one word less.
        """
        n = len(self._first)
        group = np.zeros(n, dtype=np.int32)
        for _ in range(longest):
            tail = group[self._next]
            new = np.ones(n, dtype=bool)
            new[1:] = (self._first[1:] != self._first[:-1]) | (tail[1:] != tail[:-1])
            low = np.flatnonzero(new)
            yield low, np.diff(np.r_[low, n]), group[low], tail[low]
            group = np.cumsum(new, dtype=np.int32) - 1

    def words(self, low: np.ndarray, length: int) -> np.ndarray:
        """The words of phrases of one length, a row for each interval."""
        columns = []
        for _ in range(length):
            columns.append(self._first[low])
            low = self._next[low]
        return np.stack(columns, axis=1)

    def phrase_keys(self, words: np.ndarray) -> np.ndarray:
        """One number for each row of words, the same in every shard."""
        total = np.zeros(len(words), dtype=np.uint64)
        for k in range(words.shape[1]):
            total = (total + self._keys[words[:, k]]) * _FACTOR
        return mix(total).view(np.int64)

    def count(self, longest: int, frequent: Callable[[np.ndarray], np.ndarray],
              checked: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Length, keys, interval starts and counts of phrases of more than ``checked`` words.

        ``frequent`` tells by their keys which phrases of ``checked`` words may be inside.
        """
        kept = np.zeros(0, dtype=bool)
        for length, (low, width, head, tail) in enumerate(self.intervals(longest), 1):
            kept = kept[head] & kept[tail] if length > 1 else self._first[low] != 0
            if length < checked:
                continue
            every = np.flatnonzero(kept)
            for k in range(0, len(every), PHRASES_AT_ONCE):
                at = every[k:k + PHRASES_AT_ONCE]
                keys = self.phrase_keys(self.words(low[at], length))
                if length == checked:
                    kept[at] = frequent(keys)
                else:
                    yield length, keys, low[at], width[at]


INDEX = "before binary, keys binary, words binary, ends binary, langs array<string>, word_langs binary"
# A phrase in a shard.  ``spot`` is its place there, its count and its length in one
# number, as every column of these many rows takes eight bytes.
COUNTS = "key long, shard long, spot long"


@dataclass
class Vocabulary:
    """Distinct words: their hashes, their bytes end to end, where each one ends, and the number of its language."""
    keys: np.ndarray
    text: np.ndarray
    ends: np.ndarray
    langs: np.ndarray

    @staticmethod
    def cut(keys: np.ndarray, text: np.ndarray, begin: np.ndarray, end: np.ndarray, langs: np.ndarray) -> Vocabulary:
        """The distinct ones of words that lie at ``begin`` to ``end`` in ``text``."""
        keys, first = np.unique(keys, return_index=True)
        lengths = (end - begin)[first]
        ends = np.cumsum(lengths)
        inside = np.arange(lengths.sum()) + np.repeat(begin[first] - ends + lengths, lengths)
        return Vocabulary(keys, text[inside], ends, langs[first])

    @staticmethod
    def joined(parts: list[Vocabulary]) -> Vocabulary:
        before = np.cumsum([0, *(len(p.text) for p in parts)])
        end = np.concatenate([p.ends + b for p, b in zip(parts, before)])
        keys, text, langs = (np.concatenate([getattr(p, c) for p in parts]) for c in ("keys", "text", "langs"))
        return Vocabulary.cut(keys, text, np.r_[0, end[:-1]], end, langs)


def _read_words(texts: pa.RecordBatch, lang_names: dict[str, int]) -> tuple[np.ndarray, Vocabulary]:
    """The hash of each word in order, with 0 between pieces of text, and the distinct words.

    One word in two languages is two words.  ``lang_names`` numbers the languages met.
    """
    langs = texts.column("lang").dictionary_encode()
    number = np.array([lang_names.setdefault(name, len(lang_names)) for name in langs.dictionary.to_pylist()], dtype=np.int32)
    salt, at = pack(langs.dictionary)
    data, starts = pack(texts.column("text"))
    data = LOWER[data]
    begin, end, owner = words(data, starts, WORD)
    lang = langs.indices.to_numpy()[owner]
    # The language's hash is mixed once more: a word may be spelled like its own, or another, language.
    hashes = mix(RangeHasher(data)(begin, end) ^ mix(RangeHasher(salt)(at[:-1], at[1:]))[lang])
    # Pieces end where a break, or a text's end, lies between two words.
    piece = np.cumsum(BREAK[data])[begin] + owner
    ended = np.r_[np.flatnonzero(piece[1:] != piece[:-1]) + 1, len(piece)]
    return np.insert(hashes, ended, 0), Vocabulary.cut(hashes, data, begin, end, number[lang])


def _index_texts(docs: DataFrame) -> DataFrame:
    """An index for each shard of ``lang`` and ``text``, with the shard's vocabulary."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, Vocabulary]] = []
        names: dict[str, int] = {}
        size = 0

        def shard() -> pa.RecordBatch:
            known = Vocabulary.joined([v for _, v in held])
            keys = np.r_[np.uint64(0), known.keys]
            numbers = np.searchsorted(keys, np.concatenate([h for h, _ in held])).astype(np.int32)
            parts = [PhraseIndex.transform(numbers), keys, known.text, known.ends, list(names), known.langs]
            return pa.RecordBatch.from_arrays([
                pa.array([p], pa.list_(pa.string())) if isinstance(p, list) else pa.array([p.tobytes()], pa.binary()) for p in parts],
                names=["before", "keys", "words", "ends", "langs", "word_langs"])

        for batch in slices(batches, "text", HASHED_BYTES):
            held.append(_read_words(batch, names))
            size += batch.column("text").nbytes
            if size >= SHARD_BYTES:
                yield shard()
                held, size = [], 0
        if held:
            yield shard()

    return store(docs.select("lang", "text").mapInArrow(index, INDEX).select(
        F.monotonically_increasing_id().alias("shard"), "*"), "phrase_index")


def _open(row: dict) -> PhraseIndex:
    return PhraseIndex(np.frombuffer(row["before"], "<i4"), np.frombuffer(row["keys"], "<u8"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows))


def _join_lists(index: DataFrame, lists: DataFrame) -> DataFrame:
    """Indexes with the list of each shard; the lists are hashed, so that the large rows aren't sorted."""
    tasks = min(MOST_TASKS, index.count() + 1)
    return index.repartition(tasks, "shard").join(lists.hint("shuffle_hash"), "shard")


def _frequent(index: DataFrame, least: int, longest: int, shorter: DataFrame | None = None, checked: int = 0) -> DataFrame:
    """Phrases of ``checked`` + 1 to ``longest`` words that occur ``least`` times in all.

    A row for each shard that has them: ``key``, ``length``, ``shard``, ``place``, ``total``.
    ``shorter`` has the frequent phrases of ``checked`` words.  A bitmap of them goes to
    the indexes, which then stay where they are.  A rare phrase that it lets through
    costs some rows, but nothing around it reaches ``least``.  If they are too many for
    the bitmap, the indexes are joined with the list of each shard.
    """
    bitmap = None
    if shorter is not None:
        known = shorter.select("key").distinct()
        bitmap = bitmap_of(known) if known.count() <= MOST_MARKED else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            shard = row.column("shard")[0].as_py()
            if "frequent" in row.schema.names:
                frequent = partial(np.isin, test_elements=row.column("frequent").flatten().to_numpy())
            else:
                frequent = partial(maybe_in, bitmap)
            found = _open(row.select(["before", "keys"]).to_pylist()[0])
            for length, keys, low, width in found.count(longest, frequent, checked):
                spot = (low.astype(np.int64) << 32) | (width << 3) | length
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), shard)), pa.array(spot)],
                                                 names=["key", "shard", "spot"])

    shards = index.select("shard", "before", "keys")
    if shorter is not None and bitmap is None:
        shards = _join_lists(shards, shorter.groupBy("shard").agg(F.collect_list("key").alias("frequent")))
    # A phrase has one row in each shard at most, however common it is.
    total = F.sum(F.expr("(spot & 4294967295) div 8")).over(Window.partitionBy("key"))
    return store(shards.mapInArrow(count, COUNTS).withColumn("total", total).where(F.col("total") >= least).select(
        "key", F.expr("int(spot & 7)").alias("length"), "shard", F.expr("int(spot >> 32)").alias("place"), "total"),
        "frequent_phrases")


def _described(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Text and language of phrases (``key``, ``length``, ``shard``, ``place``, ``total``), and the keys of their parts.

    ``parts`` has the keys of both sides of each cut.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            values = row.drop_columns(["wanted"]).to_pylist()[0]
            found = _open(values)
            text, ends = values["words"], np.r_[0, 0, np.frombuffer(values["ends"], "<i8")]
            langs = np.r_[0, np.frombuffer(values["word_langs"], "<i4")]
            wanted = pa.RecordBatch.from_struct_array(row.column("wanted").flatten())
            lengths = wanted.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                these = wanted.filter(pa.array(lengths == length))
                numbers = found.words(these.column("place").to_numpy().astype(np.int64), length)
                phrases = [b" ".join([text[ends[w]:ends[w + 1]] for w in line]).decode() for line in numbers]
                sides = [[found.phrase_keys(part).tolist() for part in (numbers[:, :k], numbers[:, k:])] for k in range(1, length)]
                parts = [[{"cut": k, "left": left[i], "right": right[i]} for k, (left, right) in enumerate(sides, 1)]
                         for i in range(len(these))]
                yield pa.RecordBatch.from_arrays([
                    these.column("key"), these.column("length"), these.column("total"),
                    pa.array([values["langs"][k] for k in langs[numbers[:, 0]]], pa.string()), pa.array(phrases, pa.string()),
                    pa.array(parts, pa.list_(pa.struct([("cut", pa.int32()), ("left", pa.int64()), ("right", pa.int64())])))],
                    names=["key", "length", "a", "lang", "phrase", "parts"])

    # One shard describes a phrase; its list is no longer than its text.
    chosen = phrases.groupBy("key", "length", "total").agg(F.min(F.struct("shard", "place")).alias("at"))
    lists = chosen.groupBy("at.shard").agg(F.collect_list(F.struct("key", "length", "total", "at.place")).alias("wanted"))
    return store(_join_lists(index, lists).mapInArrow(
        describe, "key long, length int, a long, lang string, phrase string, parts array<struct<cut:int,left:long,right:long>>"),
        "phrases")


def find_collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST_COUNT,
                      reported: int = REPORTED) -> DataFrame:
    """The ``reported`` phrases of each language whose parts stand together most.

    Phrases have two to ``LONGEST`` words, don't cross punctuation or lines, and
    occur ``a`` >= ``least`` times.  With ``n`` words in the language, a phrase cut
    into parts that occur ``l`` and ``r`` times scores ``1000 a n / (l r)``, rounded
    down, at the cut where that is least.  A phrase that only ever occurs inside one
    longer phrase is left out.  Ties rank by ``a``, then by the phrase's bytes.  A null
    language is ``und``, a null text is empty; phrases are told apart by 64-bit hashes.
    """
    index = _index_texts(docs.select(F.coalesce(docs[lang_col], F.lit(NO_LANGUAGE)).alias("lang"), docs[text_col].alias("text")))
    single = _frequent(index, least, 1)
    pairs = _frequent(index, least, 2, single, 1)
    longer = _frequent(index, least, LONGEST, pairs, 2)
    phrases = _described(index, single.unionByName(pairs).unionByName(longer))

    # A longer phrase leaves out its two inner ones if they are no more frequent.
    inner = phrases.where("length > 2").select("a", F.explode(F.array(
        F.element_at("parts", -1)["left"], F.element_at("parts", 1)["right"])).alias("key"))
    inside = inner.groupBy("key").agg(F.max("a").alias("in_longer"))
    candidates = phrases.where("length > 1").join(inside, "key", "left").where("in_longer is null or in_longer < a")

    counts = store(phrases.select("key", "a"), "phrase_counts")
    totals = _language_sizes(index)
    cuts = (candidates.select("lang", "phrase", "a", F.inline("parts"))
            .join(counts.select(F.col("key").alias("left"), F.col("a").alias("l")), "left")
            .join(counts.select(F.col("key").alias("right"), F.col("a").alias("r")), "right").join(totals, "lang"))

    def whole(expression: str) -> str:
        return f"cast({expression} as decimal(18, 0))"

    score = F.expr(f"({whole('1000 * a')} * {whole('n')}) div ({whole('l')} * {whole('r')})")
    worst = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    return (worst.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score"))


def _language_sizes(index: DataFrame) -> DataFrame:
    """``n``, the words of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            values = row.to_pylist()[0]
            numbers = np.frombuffer(values["before"], "<i4")
            lang = np.frombuffer(values["word_langs"], "<i4")[numbers[numbers > 0] - 1]
            yield pa.RecordBatch.from_arrays([pa.array(values["langs"], pa.string()), pa.array(
                np.bincount(lang, minlength=len(values["langs"])))], names=["lang", "n"])

    return index.select("before", "word_langs", "langs").mapInArrow(count, "lang string, n long").groupBy("lang").agg(
        F.sum("n").alias("n"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of the ``documents`` table."""
    return find_collocations(read_table(spark, folder, "documents"))
