"""Vectorised word handling for Arrow text columns.

A word is a run of characters other than the ASCII white space ``\\x20`` and
``\\x09``-``\\x0D``. Every helper works on whole batches of texts at once: the
UTF-8 bytes of a batch are scanned with NumPy, and words, shingles and windows
are 64-bit hashes, so that no per-word Python object is made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; temporaries take about forty times as much.
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BARE = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so distinct stays distinct)."""
    x = np.asarray(x).astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factors = np.full(max(n, 1 << 16), _BASE if kind == "up" else _INVERSE)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind][:n]


def _span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    moved = (sums[end] - sums[start]) * _power("down", len(sums))[start]
    return mix(moved + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``data`` holds the bytes of all texts, ``text_at`` where each text starts in
    them, ``start`` and ``end`` each word's bytes, ``hash`` its 64-bit hash,
    ``row`` the text it belongs to, and ``first`` the first word of each text
    (with one more entry at the end). ``sums`` gives the hash of any byte range.
    """

    data: np.ndarray
    text_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal bytes have equal hashes wherever they stand."""
        return _span_hash(self.sums, start, end)

    @property
    def count(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null as empty) and the n + 1 text offsets."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def find_words(texts: pa.Array, lower: bool = False, punctuation: bool = True) -> Words:
    """Find and hash the words of a text column. ``lower`` folds A-Z first; without
    ``punctuation``, ASCII marks separate words as white space does."""
    data, at = text_bytes(texts)
    n = len(data)
    if lower:
        data = _LOWER[data]
    if not punctuation:
        data = _BARE[data]
    inside = np.zeros(n + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    # A text starts a new word even when the one before it ends without white space.
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < n)]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, np.uint64)
    if n:
        np.cumsum(_BYTE_CODE[data] * _power("up", n), out=total[1:])
    first = np.searchsorted(start, at)
    return Words(data, at, start, end, _span_hash(total, start, end),
                 np.repeat(np.arange(len(at) - 1), np.diff(first)), first, total)


def windows(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, the text and the first word of each.

    With ``short``, a text of fewer words gives its whole sequence as one window.
    """
    n, count = len(words.hash), words.count
    if n == 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    room = words.first[words.row + 1] - np.arange(n)
    length = np.minimum(room, size)
    keep = room >= size
    if short:
        keep |= (np.arange(n) == words.first[words.row]) & (count[words.row] < size)
    at = np.flatnonzero(keep)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        more = length[at] > k
        step = words.hash[np.minimum(at + k, n - 1)]
        value = np.where(more, mix(value * np.uint64(3) + step), value)
    return value, words.row[at], at


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``limit`` bytes;
    a single longer text stands alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.concatenate([[0], np.cumsum(size.astype(np.int64))])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(part, part[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def per_slice(function: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text"):
    """A ``mapInArrow`` function that applies ``function`` to bounded slices of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, column):
            yield function(piece)
    return run


class WordCache:
    """Token ids of the words that a worker process has met, by word hash.

    Each distinct word is encoded once. Beyond ``limit`` words the cache starts anew,
    which costs time but no result."""

    def __init__(self, dtype: np.dtype, limit: int):
        self.limit, self.dtype = limit, dtype
        self.clear()

    def clear(self) -> None:
        self.keys, self.start, self.size = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids, self.used = np.empty(1 << 20, self.dtype), 0

    def encode(self, hashed: np.ndarray,
               learn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and the n + 1 places between words.

        ``learn`` gets the positions of words not met before and returns their ids end
        to end and how many each has."""
        distinct, first, inverse = np.unique(hashed, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > self.limit:
            self.clear()
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if new.any():
            ids, sizes = learn(first[new])
            while self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty(len(self.ids) // 2, self.dtype)])
            self.ids[self.used:self.used + len(ids)] = ids
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.start = np.insert(self.start, at[new], self.used + np.cumsum(sizes) - sizes)
            self.size = np.insert(self.size, at[new], sizes)
            self.used += len(ids)
            at = np.searchsorted(self.keys, distinct)
        place = at[inverse]
        after = np.concatenate([[0], np.cumsum(self.size[place], dtype=np.int64)])
        return self.ids[np.arange(after[-1]) + np.repeat(self.start[place] - after[:-1], self.size[place])], after
