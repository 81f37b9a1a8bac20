"""Vectorised text features for Arrow batches: word hashes, shingles and byte n-grams without per-word Python.

Words are maximal runs of bytes other than space and \\x09-\\x0D, with A-Z lower-cased. Every function takes
the concatenated bytes of several texts and the offsets where each text starts, so a batch of documents costs
a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_BLOCK = 1 << 20
_ROOT = 0x9E3779B97F4A7C17  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _byte_tables(fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-casing table, white-space table and a random 64-bit value per byte (0 for white space)."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    space = np.zeros(256, bool)
    space[[32, 9, 10, 11, 12, 13]] = True
    value = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        value = value[lower]
    value[space] = 0
    return lower, space, value


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    return _power_table(_ROOT, _BLOCK), _power_table(pow(_ROOT, -1, 1 << 64), _BLOCK)


def _power_table(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``: (first row, end row, bytes, offsets).

    A null text counts as empty; a longer text makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a word starts; a text's first byte never continues the word before it."""
    space = _byte_tables()[1][data]
    first = ~space
    first[1:] &= space[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = ~space[begins]
    return np.flatnonzero(first)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the offsets of each text's words in that array; A-Z equal a-z if ``fold_case``."""
    starts = word_starts(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    hashes = np.empty(len(starts), np.uint64)
    value, (up, down) = _byte_tables(fold_case)[2], _powers()
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _BLOCK, "right")) - 1)
        j = len(starts) if len(data) - starts[i] <= _BLOCK else min(j, len(starts))
        begin, end = starts[i], starts[j] if j < len(starts) else len(data)
        local = starts[i:j] - begin
        if end - begin > _BLOCK:  # one very long word
            up_here, down_here = _power_table(_ROOT, end - begin), down
        else:
            up_here, down_here = up, down
        hashes[i:j] = np.add.reduceat(value[data[begin:end]] * up_here[:end - begin], local) * down_here[local]
        i = j
    return mix(hashes), bounds


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` words within one text, and the offsets of each text's runs."""
    if n == 1:
        return words, bounds
    counts = np.maximum(np.diff(bounds) - (n - 1), 0)
    out = np.concatenate([[0], np.cumsum(counts)])
    if len(words) < n:
        return np.zeros(0, np.uint64), out
    rolled = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        rolled *= np.uint64(_ROOT)
        rolled += words[k:len(words) - n + 1 + k]
    inside = np.ones(len(rolled), bool)  # a run that ends in a later text is none
    for k in range(1, n):
        ends = bounds[1:-1] - k
        inside[ends[(ends >= 0) & (ends < len(rolled))]] = False
    return mix(rolled[inside]), out


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int = 5, bits: int = 52) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text as sorted ``bits``-bit hashes, and each text's offsets.

    A text with fewer than ``n`` words has its whole word sequence as its one shingle; without words, none.
    """
    words, bounds = word_hashes(data, offsets)
    grams, ends = ngram_hashes(words, bounds, n)
    counts, lengths = np.diff(ends), np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    short = np.flatnonzero((lengths > 0) & (lengths < n))
    if len(short):
        whole = np.array([_sequence_hash(words[bounds[i]:bounds[i + 1]]) for i in short], np.uint64)
        grams, owner = np.concatenate([grams, whole]), np.concatenate([owner, short])
    low = grams >> np.uint64(64 - bits)
    step = 1 << (64 - bits)
    sets, sizes = [], []
    for first in range(0, len(counts), step):
        here = (owner >= first) & (owner < first + step) if len(counts) > step else slice(None)
        keyed = ((owner[here] - first).astype(np.uint64) << np.uint64(bits)) | low[here]
        keyed.sort()
        keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])] if len(keyed) else keyed
        sizes.append(np.bincount((keyed >> np.uint64(bits)).astype(np.int64), minlength=min(step, len(counts) - first)))
        sets.append(keyed & np.uint64((1 << bits) - 1))
    if not sets:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(sets), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _sequence_hash(words: np.ndarray) -> int:
    h = len(words)
    for w in words.tolist():
        h = (h * _ROOT + w) & 0xFFFFFFFFFFFFFFFF
    return int(mix(np.array([h], np.uint64))[0])


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (along the first axis) within each segment; 0 for an empty one."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(bounds) > 0)
    if len(full):
        out[full] = np.add.reduceat(values[:bounds[-1]], bounds[:-1][full], axis=0)
    return out


def segment_max(values: np.ndarray, bounds: np.ndarray, empty: float = 0.0) -> np.ndarray:
    """Largest of ``values`` within each segment; ``empty`` for an empty one."""
    out = np.full((len(bounds) - 1, *values.shape[1:]), empty, values.dtype)
    full = np.flatnonzero(np.diff(bounds) > 0)
    if len(full):
        out[full] = np.maximum.reduceat(values[:bounds[-1]], bounds[:-1][full], axis=0)
    return out
