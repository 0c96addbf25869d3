"""Texts of an Arrow batch as one byte array, cut into words and hashed with numpy.

A batch is worked on in slices of a few megabytes, so memory follows the slice
(or the longest single text), not the batch.  Everything here runs inside Spark
tasks.  Hashes are 64-bit: polynomial in the bytes, then mixed; two different
words of one corpus of a billion distinct words collide with a chance of a few
percent, and chains of words or shingles with a far smaller one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Letters, digits and every byte of a non-ASCII character (after lower-casing).
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True

# Everything but the six ASCII space characters.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[32, *range(9, 14)]] = False


def slices(batches: Iterator[pa.RecordBatch], text: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Each batch in row slices holding at most ``max_bytes`` of ``text`` (or one row)."""
    for batch in batches:
        ends = np.cumsum(np.diff(pack(batch.column(text))[1]))
        row = 0
        while row < batch.num_rows:
            done = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def pack(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (n + 1 numbers).

    A null text has no bytes.
    """
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    starts = starts[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not len(starts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def gather(values: list[bytes], chosen: pa.Array, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``chosen`` of ``values`` end to end, and where those from each of ``cuts`` on start."""
    data, starts = pack(pa.array(values, pa.large_binary()).take(chosen))
    return data, starts[cuts]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class RangeHasher:
    """Hashes of any byte ranges of ``data``, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        # In place: eight bytes of sums and of powers for each byte of data are all that is held.
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        powers = np.full(n + 1, _BASE, dtype=np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        terms = self._sums[1:]
        np.add(data, np.uint64(1), out=terms)
        terms *= powers[:n]
        np.cumsum(terms, out=terms)
        powers[1:] = _BASE_INVERSE
        self._inverse = np.multiply.accumulate(powers, out=powers)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position that has as many."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


class Lookup:
    """Non-negative numbers by distinct 64-bit hashes (none of them 0), found for whole arrays at once."""

    def __init__(self, keys: np.ndarray, numbers: np.ndarray):
        self._tables = []
        while len(keys):  # what shares a place with another goes into the next, smaller table
            drop = np.uint64(64 - (4 * len(keys)).bit_length())
            held, number = np.zeros(1 << 64 - int(drop), np.uint64), np.full(1 << 64 - int(drop), -1, np.int32)
            place = keys >> drop
            held[place] = keys
            same = held[place] == keys
            number[place[same]] = numbers[same]
            self._tables.append((drop, held, number))
            keys, numbers = mix(keys[~same]), numbers[~same]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for unknown keys."""
        found, left = np.full(len(keys), -1, np.int32), np.arange(len(keys))
        for drop, held, number in self._tables:
            place = keys >> drop
            same = held[place] == keys
            found[left[same]] = number[place[same]]
            other = ~same & (held[place] != 0)  # an empty place ends the search
            keys, left = mix(keys[other]), left[other]
        return found


def words(data: np.ndarray, starts: np.ndarray,
          is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each longest run of word bytes within one text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    filled = starts[:-1][starts[:-1] < starts[1:]]
    before[filled] = False
    after[filled[1:] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    return start, end, np.searchsorted(starts, start, "right") - 1


def chained(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One number for each row of hashes, which are given column by column (not yet mixed)."""
    total = np.uint64(0)
    for column in columns:
        total = (total + column) * _BASE
    return total


def chains(hashes: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``length`` consecutive words of one owner, and the position of each first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = chained(hashes[k:k + n] for k in range(length))
    at = np.flatnonzero(owner[:n] == owner[length - 1:])
    return mix(total[at]), at
