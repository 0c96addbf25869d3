"""Rearranged and packed training texts, and collocations, against brute force on made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from logweave.llm import fill_in_middle, packing

SCHEMA = "doc_id long, text string, id string, ids string"
# Made up for the tests: accents, signs beyond the basic plane, markers and odd white space.
ODD = ["", None, "a", "é", "\U0001F600", "  two  spaces \n\n", "<P> in the text", "<", "x<S", "\x00\x01", "<|endoftext|> it's"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    rows = [(n, text, "clash", None) for n, text in enumerate(ODD)]
    rows += [(None, "no id", None, None), (3, "é", None, None), (3, "é", None, None)]
    rows += [(100 + n, "".join(rng.choice("ab é€\U0001F600\n<") for _ in range(rng.randrange(1, 60))), "x", "y") for n in range(300)]
    rows.append((999, "long ünbroken text " * 9000, None, None))
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_places_of_code_points():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice("aé€\U0001F600") for _ in range(rng.randrange(40)))
        points = fill_in_middle.CodePoints(np.frombuffer(text.encode(), np.uint8))
        ends = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
        assert points.place(np.arange(len(text) + 1)).tolist() == ends.tolist()
        assert points.count(ends).tolist() == list(range(len(text) + 1))


def test_rearranged_texts_are_restored(docs):
    out = fill_in_middle.fill_in_middle(docs, percent=80, suffix_first_percent=50)
    rows = out.withColumn("again", fill_in_middle.restored(out.output, out.form)).collect()
    texts: dict = {}
    for row in docs.collect():
        texts.setdefault(row.doc_id, []).append(row.text or "")
    assert len(rows) == docs.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id][0]
        assert (r.again, r.n) == (text, len(text))
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None
            continue
        a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
        prefix, suffix = "<P>" + text[:a], "<S>" + text[b:]
        assert r.output == (prefix + suffix if r.form == "psm" else suffix + prefix) + "<M>" + text[a:b]
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_packer_places_every_token_once(monkeypatch):
    monkeypatch.setattr(packing, "OPEN_WINDOWS", 20)
    rng = random.Random(4)
    for largest in (3, 40, 150):
        packer = packing.Packer(64)
        sizes = [rng.randrange(1, largest) for _ in range(500)]
        for doc, size in enumerate(sizes):
            packer.add((doc, size), np.arange(size, dtype=np.uint32))
        packer.close()
        seen = [(doc[0], t, start + k) for s in packer.full for doc, start, tokens in s for k, t in enumerate(tokens.tolist())]
        assert sorted((doc, at) for doc, _, at in seen) == [(doc, at) for doc, size in enumerate(sizes) for at in range(size)]
        assert all(t == at for _, t, at in seen)
        fills = [sum(len(p[2]) for p in s) for s in packer.full]
        short = [f for f in fills if f != 64]
        assert all(f & (f - 1) == 0 for f in fills) and len(short) == len(set(short)) < 7


def test_most_documents_stay_whole():
    rng = random.Random(4)
    packer = packing.Packer(2048)
    for doc in range(3000):
        packer.add((doc, 0), np.zeros(rng.randrange(100, 1000), dtype=np.uint32))
    packer.close()
    # Laying documents end to end would cut one at nearly every window's end.
    cuts = sum(len(s) for s in packer.full) - 3000
    assert 2 * cuts < len(packer.full)


def test_packed_sequences_hold_all_texts(docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    found: dict = {}
    sequences = packing.pack_texts(docs.where("doc_id <> 3"), os.path.join(folder, packing.RANK_FILE), window=256).collect()
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4")
        assert [p.offset for p in row.pieces] == np.cumsum([0] + [p.length for p in row.pieces])[:-1].tolist()
        assert sum(p.length for p in row.pieces) == len(ids) <= 256
        for p in row.pieces:
            found.setdefault(p.id, []).append((p.start, ids[p.offset:p.offset + p.length].tolist(), p.doc_tokens))
    for row in docs.where("doc_id <> 3").collect():
        pieces = sorted(found.pop(row.doc_id))
        ids = [i for p in pieces for i in p[1]]
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert {p[2] for p in pieces} == {len(ids)}
    assert not found and len({r.sequence_id for r in sequences}) == len(sequences)
    assert packing.pack_texts(docs.limit(0), os.path.join(folder, packing.RANK_FILE)).count() == 0
