"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can end its encoding.
``last`` stores that token per byte: it is the longest token ending there that
may follow the encoding of what precedes it.  Following ``last`` from the end
gives the ids.  Appending bytes extends ``last`` without touching what is there;
an edit keeps it up to the first changed byte.  Time is linear in the length of
a piece, whatever it holds.  Short pieces, which are nearly all, are encoded many
at a time: the same byte of each, then the next.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from logweave.llm.packed import Lookup, RangeHasher, gather, mix, pack, slices
from logweave.llm.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are split into pieces; no token crosses a piece.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space of other kinds, and the character that marks cuts in :func:`parts`.
_RARE = re.compile("[^\\S \n]|\0")
# Parts of texts and token pairs remembered per Python worker (when full, the memory starts anew).
REMEMBERED = 300_000
# Pieces of up to SHORT bytes are encoded together, TOGETHER at a time; their token pairs
# are remembered in 2 ** PAIR_BITS places.
SHORT = 32
TOGETHER = 1 << 15
PAIR_BITS = 20
# Bytes of text encoded at a time: with more, a worker's memory grows, and time hardly falls.
TEXT_SLICE = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 token, space, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def parts(text: str, split: regex.Pattern) -> list[str]:
    """``text`` in parts of one or more whole pieces.

    A piece ends before a single space and on both sides of a single line break.
    Cutting there is fast and gives fewer parts; ``split`` finds the pieces of texts
    with other white space.
    """
    if not _RARE.search(text):
        found = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        if "" not in found and " " not in found:
            return found
    return split.findall(text)


class PrefixEncoder:
    """Encodes bytes with a vocabulary whose ranks are also its merge order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # States read bytes one by one: a state is the longest ending of what was
        # read that begins some token; ``_ends`` is the longest token ending there.
        self._beginnings = {token[:k] for token in ranks for k in range(1, len(token) + 1)}
        self._states: dict[bytes, int] = {b"": 0}
        self._texts, self._moves, self._ends = [b""], [{}], [-1]
        self._shorter: dict[int, int] = {}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._follows: dict[tuple[int, int], bool] = {}

    def _made_of(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives ``token`` (none for a single byte)."""
        if token not in self._halves:
            whole, found = self.tokens[token], None
            if len(whole) > 1:
                parts = [bytes([b]) for b in whole]
                while len(parts) > 2:
                    merges = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
                    at = merges.index(min(merges))
                    parts[at:at + 2] = [parts[at] + parts[at + 1]]
                found = (self.ranks[parts[0]], self.ranks[parts[1]])
            self._halves[token] = found
        return self._halves[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``left`` then ``right`` is how their joined bytes are encoded.

        It is not if, while the two were being built, an earlier merge was due
        across their border.  Undoing the latest merge on either side, step by
        step, shows every pair of tokens that ever met there.
        """
        pair = (left, right)
        if pair not in self._follows:
            if len(self._follows) >= REMEMBERED:
                self._follows.clear()
            self._follows[pair] = self._border_holds(left, right)
        return self._follows[pair]

    def _border_holds(self, left: int, right: int) -> bool:
        # Equal merges go from left to right: one across the border comes
        # after the same merge on its left, and before that on its right.
        left_made, right_made = float("inf"), float("inf")
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < left_made and across <= right_made:
                return False
            left_parts, right_parts = self._made_of(left), self._made_of(right)
            if left_parts is None and right_parts is None:
                return True
            if right_parts is None or left_parts is not None and left > right:
                left_made, left = left, left_parts[1]
            else:
                right_made, right = right, right_parts[0]

    def _longest_token(self, data: bytes) -> int:
        """The longest token that ends ``data``."""
        return next(self.ranks[data[k:]] for k in range(len(data)) if data[k:] in self.ranks)

    def _move(self, state: int, byte: int) -> int:
        """The state after ``byte``, worked out once."""
        text = self._texts[state] + bytes([byte])
        while text not in self._beginnings:
            text = text[1:]
        if text not in self._states:
            self._states[text] = len(self._texts)
            self._texts.append(text)
            self._moves.append({})
            self._ends.append(self._longest_token(text))
        self._moves[state][byte] = self._states[text]
        return self._states[text]

    def extend(self, last: list[int], data: bytes) -> list[int]:
        """Fill ``last`` for the bytes of ``data`` that it doesn't cover yet."""
        tokens, moves, ends, shorter, follows = self.tokens, self._moves, self._ends, self._shorter, self._follows
        state, done = 0, len(last)
        for byte in data[max(0, done - self.longest):done]:
            state = moves[state].get(byte) or self._move(state, byte)
        for end, byte in enumerate(data[done:], done + 1):
            state = moves[state].get(byte) or self._move(state, byte)
            token = ends[state]
            before = end - len(tokens[token])
            while before:
                held = follows.get((last[before - 1], token))
                if held or held is None and self.may_follow(last[before - 1], token):
                    break
                if token not in shorter:
                    shorter[token] = self._longest_token(tokens[token][1:])
                token = shorter[token]
                before = end - len(tokens[token])
            last.append(token)
        return last

    def encode(self, data: bytes) -> list[int]:
        """The token ids of one piece."""
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.ids(self.extend([], data))

    def ids(self, last: list[int]) -> list[int]:
        """The token ids that ``last`` stands for."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return out[::-1]

    def edit(self, last: list[int], old: bytes, new: bytes) -> list[int]:
        """``last`` for ``new``, reusing that of ``old`` up to the first change."""
        same = len(os.path.commonprefix([old, new]))
        return self.extend(last[:same], new)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


class PieceEncoder:
    """Encodes many pieces side by side, as :class:`PrefixEncoder` does one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = PrefixEncoder(ranks)
        self._longest = min(SHORT, self.single.longest)
        tokens = list(ranks)
        data, starts = pack(pa.array(tokens, pa.binary()))
        self._token = Lookup(RangeHasher(data)(starts[:-1], starts[1:]), np.fromiter(ranks.values(), np.int32))
        # The two tokens each token is made of (-1: a single byte), and every two that make one.
        self._halves = np.full((max(ranks.values()) + 1, 2), -1)
        for token in ranks.values():
            self._halves[token] = self.single._made_of(token) or -1
        made = np.array([(ranks[t[:k]], ranks[t[k:]], ranks[t]) for t in tokens for k in range(1, len(t))
                         if t[:k] in ranks and t[k:] in ranks], np.int64).reshape(-1, 3)
        self._merged = Lookup(self._pair(made[:, 0], made[:, 1]), made[:, 2])
        self._follows = np.zeros(1 << PAIR_BITS, np.int64)
        self.texts = [self.single.tokens.get(token, b"") for token in range(len(self._halves))]
        self._sizes = np.fromiter(map(len, self.texts), np.int64)

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix((left.astype(np.uint64) << np.uint64(32)) + right.astype(np.uint64) + np.uint64(1))

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = self._pair(left, right)
        place = pair >> np.uint64(64 - PAIR_BITS)
        # The upper bits name the pair, the lowest holds the answer.
        name = (pair << np.uint64(1)).view(np.int64)
        known = self._follows[place]
        new = np.flatnonzero((known & -2) != name)
        if len(new):
            _, first, again = np.unique(name[new], return_index=True, return_inverse=True)
            held = self._borders_hold(left[new[first]], right[new[first]])[again]
            known[new] = name[new] | held
            self._follows[place[new]] = known[new]
        return (known & 1).astype(bool)

    def _borders_hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`PrefixEncoder.may_follow` for many pairs."""
        holds = np.ones(len(left), dtype=bool)
        at, left, right = np.arange(len(left)), left.astype(np.int64), right.astype(np.int64)
        left_made = right_made = np.full(len(left), len(self._halves))
        while len(at):
            across = self._merged(self._pair(left, right))
            broken = (across >= 0) & (across < left_made) & (across <= right_made)
            holds[at[broken]] = False
            left_parts, right_parts = self._halves[left], self._halves[right]
            left_whole, right_whole = left_parts[:, 0] < 0, right_parts[:, 0] < 0
            undo_left = ~left_whole & (right_whole | (left > right))
            left_made, right_made = np.where(undo_left, left, left_made), np.where(undo_left, right_made, right)
            left, right = np.where(undo_left, left_parts[:, 1], left), np.where(undo_left, right, right_parts[:, 0])
            on = ~broken & ~(left_whole & right_whole)
            at, left, right, left_made, right_made = (a[on] for a in (at, left, right, left_made, right_made))
        return holds

    def _last_tokens(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """``last`` of all pieces; the longest pieces come first."""
        hasher, last = RangeHasher(data), np.zeros(len(data), np.int32)
        for size in range(1, int(length.max(initial=0)) + 1):
            end = start[:np.searchsorted(-length, -size, "right")] + size
            for width in range(min(size, self._longest), 0, -1):
                begin = end - width
                token = self._token(hasher(begin, end))
                fits = np.flatnonzero(token >= 0)
                if width < size:
                    fits = fits[self._may_follow(last[begin[fits] - 1], token[fits])]
                last[end[fits] - 1] = token[fits]
                end = np.delete(end, fits)
                if not len(end):
                    break
        return last

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece, as packed 32-bit integers."""
        out = [b""] * len(pieces)
        order = sorted(range(len(pieces)), key=lambda k: -len(pieces[k]))
        long = next((n for n, k in enumerate(order) if len(pieces[k]) <= SHORT), len(order))
        for k in order[:long]:
            out[k] = np.array(self.single.encode(pieces[k]), np.int32).tobytes()
        for first in range(long, len(order), TOGETHER):
            some = order[first:first + TOGETHER]
            data, starts = pack(pa.array([pieces[k] for k in some], pa.binary()))
            last = self._last_tokens(data, starts[:-1], np.diff(starts))
            # Follow ``last`` from every end at once.
            ends, begins, kept = starts[1:], starts[:-1], np.zeros(len(data), dtype=bool)
            while len(ends):
                kept[ends - 1] = True
                ends = ends - self._sizes[last[ends - 1]]
                on = ends > begins
                ends, begins = ends[on], begins[on]
            ids, cuts = last[kept].tobytes(), (4 * np.r_[0, np.cumsum(kept)][starts]).tolist()
            for k, a, b in zip(some, cuts, cuts[1:]):
                out[k] = ids[a:b]
        return out


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """Encode every text, decode the ids again, and give digests of both.

    Output per row: the id, ``n_tokens``, ``ids`` (unless ``with_ids`` is
    false), ``ids_sha256`` (of the decimal ids joined by spaces) and
    ``decoded_sha256``.  A null text is empty and has no tokens.
    """
    # One fixed vocabulary and no parts yet.  A Python worker loads them once, so
    # the parts that one of its tasks has met also serve the next.
    shared = docs.sparkSession.sparkContext.broadcast((PieceEncoder(read_ranks(rank_file)), {}))
    names = ["id", "n_tokens", *["ids"] * with_ids, "ids_sha256", "decoded_sha256"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoder, known), pieces = shared.value, regex.compile(SPLIT)
        decimals = [b"%d " % token for token in range(len(encoder.texts))]

        def learn(new: list[str]) -> None:
            split = [pieces.findall(part) for part in new]
            lacking = [piece for piece in set().union(*split) if piece not in known]
            known.update(zip(lacking, encoder.encode([piece.encode() for piece in lacking])))
            known.update((part, b"".join(map(known.__getitem__, found))) for part, found in zip(new, split))

        def digests(values: list[bytes], ids: np.ndarray, cuts: np.ndarray, end: int) -> list[str]:
            """Of each text's ``values``, without the last ``end`` bytes."""
            data, at = gather(values, pa.array(ids), cuts)
            return [hashlib.sha256(data[a:max(a, b - end)]).hexdigest() for a, b in zip(at.tolist(), at[1:].tolist())]

        for batch in slices(batches, "text", TEXT_SLICE):
            found = [parts(text or "", pieces) for text in batch.column("text").to_pylist()]
            every = pa.array([part for some in found for part in some], pa.large_string()).dictionary_encode()
            distinct = every.dictionary.to_numpy(zero_copy_only=False).tolist()
            if len(known) >= REMEMBERED:
                known.clear()
            learn([part for part in distinct if part not in known])
            data, at = gather([known[part] for part in distinct], every.indices, np.cumsum([0, *map(len, found)]))
            ids, cuts = data.view(np.int32), at // 4
            columns = {"id": batch.column("id"), "n_tokens": pa.array(np.diff(cuts)),
                       "ids_sha256": pa.array(digests(decimals, ids, cuts, 1), pa.string()),
                       "decoded_sha256": pa.array(digests(encoder.texts, ids, cuts, 0), pa.string())}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names=names)

    types = {"id": "long", "n_tokens": "long", "ids": "array<int>"}
    schema = ", ".join(f"{name} {types.get(name, 'string')}" for name in names)
    return (docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
            .mapInArrow(encode, schema).withColumnRenamed("id", id_col))


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of the ``documents`` table.

    ``tokenizers`` is the folder of the rank file (default: ``TOKENIZER_DIR``).
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_texts(read_table(spark, folder, "documents"), path, with_ids=False)
