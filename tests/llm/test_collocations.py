"""Collocations against counting by hand, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from logweave.llm import collocations


def counted(rows: list[tuple], least: int, reported: int) -> list[tuple]:
    """The same report from plain counters over all phrases."""
    found: dict[str, Counter] = {}
    for lang, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for length in range(1, 6):
                for k in range(len(words) - length + 1):
                    found.setdefault(lang or "und", Counter())[tuple(words[k:k + length])] += 1
    out = []
    for lang, f in found.items():
        n = sum(v for p, v in f.items() if len(p) == 1)
        frequent = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f[p] >= f[p[i:j]]}
        ranked = []
        for p in frequent - inside:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:reported], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes, most_marked", [(1, 1000), (3000, 1000), (1 << 24, 1000), (3000, 0)])
def test_report_matches_plain_counts(spark, monkeypatch, shard_bytes, most_marked):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(collocations, "MOST_MARKED", most_marked)
    rng = random.Random(3)
    phrases = ["New York City", "ab c", "über alle Maßen gut", "one two three four five six", "a a a"]
    rows = [(None, None), ("en", ""), ("de", " \t,.\n"), ("en", "one two\x0bthree four\rfive"), (None, "only here")]
    for n in range(120):
        parts = [rng.choice(phrases) if rng.random() < 0.4 else rng.choice("ab c d É x-y 7 \U0001F600".split()) for _ in range(40)]
        rows.append((rng.choice(["en", "de", None]), "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", ".\n"]) for p in parts)))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    for reported in (25, 10_000):
        got = sorted(map(tuple, collocations.find_collocations(docs, least=6, reported=reported).collect()))
        assert got == counted(rows, 6, reported)


def test_indexes_are_moved_only_to_describe_phrases(spark, monkeypatch):
    joined, join = [], collocations._join_lists
    monkeypatch.setattr(collocations, "_join_lists", lambda index, lists: (joined.append(lists.columns), join(index, lists))[1])
    # A bitmap that lets every phrase through changes no count.
    monkeypatch.setattr(collocations, "maybe_in", lambda bitmap, keys: np.ones(len(keys), dtype=bool))
    rows = [("en", "one two three four"), ("en", "two three one two"), (None, "one rare"), ("en", None)] * 4
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(2)
    assert sorted(map(tuple, collocations.find_collocations(docs, least=5).collect())) == counted(rows, 5, collocations.REPORTED)
    assert joined == [["shard", "wanted"]]


def test_words_spelled_like_a_language(spark):
    rows = [("de", "das es und de en gut"), ("es", "el de es en und la"), ("en", "a de en es b"), (None, "dies und das und de")] * 3
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(2)
    got = sorted(map(tuple, collocations.find_collocations(docs, least=3).collect()))
    assert got == counted(rows, 3, collocations.REPORTED)


def test_no_texts(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
