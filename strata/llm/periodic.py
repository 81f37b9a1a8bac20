"""Detection of periodic runs in texts: stretches in which the same few words come round again and again.

A run that repeats at least three times holds an aligned block of words that occurs again one period later, with a block
length near the period. So at each dyadic block length, every block is compared with all places in the window that
follows it. The squared differences of a block and all its shifted counterparts add up to convolutions, worked out as
exact integer transforms modulo a prime; a sum of zero marks an occurrence. Its distance is then extended to both sides
as far as words repeat at that distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import mix, text_chunks, word_hashes

LEAST_LENGTH = 24
LEAST_PERIODS = 3
_SMALLEST_BLOCK = 8  # a run of 24 words with a period below 8 holds an aligned block of 8 and its next occurrence
_PRIME = np.uint64(15 * 2**27 + 1)  # products of two residues fit 64 bits; transforms of up to 2**27 places
_GENERATOR = 31
_BATCH = 1 << 20  # places transformed at once
_BASE = 0x9E3779B97F4A7C15
_RESULT = ("n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, "
           "collapsed_sha256 string, collapsed string")


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Find all periodic runs of each text and drop their repetitions.

    Words are what lies between white space. A run is a stretch of words with smallest period p, at least 24 words and
    three periods long, that cannot be extended. Returns the rows of ``documents`` as (doc_id, n_runs, start, length,
    period, exponent_milli, runs_sha256, collapsed_sha256, collapsed). Start, length, period and 1000 * length / period
    describe the run with the most repetitions (the first one, and then the one with the shorter period, among equals);
    they are null without a run. ``runs_sha256`` is the checksum of all runs as lines ``start,length,period``.
    ``collapsed`` is the text without the words that only repeat a run's first period, joined by spaces; it is null where
    nothing was dropped. A null or empty text has no words.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _found, f"doc_id {id_type}, {_RESULT}")


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            hashes, bounds = word_hashes(data, offsets, fold_case=False)
            runs = find_runs(hashes, bounds)
            owner = np.searchsorted(bounds, runs[:, 0], "right") - 1
            cuts = np.searchsorted(owner, np.arange(end - first + 1))
            raw = data.tobytes()
            rows = [_row(raw[offsets[i]:offsets[i + 1]].split(), runs[cuts[i]:cuts[i + 1]] - (bounds[i], 0, 0))
                    for i in range(end - first)]
            ids = batch.column("doc_id").slice(first, end - first)
            *numbers, runs_hash, text_hash, text = zip(*rows, strict=True)
            yield pa.record_batch([ids, *(pa.array(x, pa.int64()) for x in numbers),
                                   *(pa.array(x, pa.string()) for x in (runs_hash, text_hash, text))],
                                  ["doc_id", *(c.split(" ")[0] for c in _RESULT.split(", "))])


def _row(words: list[bytes], runs: np.ndarray) -> tuple:
    if not len(runs):
        return 0, None, None, None, None, sha256().hexdigest(), sha256(b" ".join(words)).hexdigest(), None
    listed, best, kept = sha256(), None, np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        listed.update(b"%d,%d,%d\n" % (start, length, period))
        kept[start + period:start + length] = False
        if best is None or length * best[2] > best[1] * period:
            best = start, length, period
    left = b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])
    return (len(runs), *best, 1000 * best[1] // best[2], listed.hexdigest(), sha256(left).hexdigest(),
            left.decode(errors="replace"))


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All periodic runs of some texts as rows (start, length, period), ordered; ``words`` holds a hash per word.

    Texts lie side by side from ``bounds`` to ``bounds``, and no run crosses them.
    """
    n = len(words)
    own = words ^ mix(np.repeat(np.arange(1, len(bounds), dtype=np.uint64), np.diff(bounds)))  # equal within one text only
    again = _next_distance(own)
    residue = own % _PRIME
    seeds = []
    block, longest = _SMALLEST_BLOCK, int(np.diff(bounds).max(initial=0))
    while block <= _SMALLEST_BLOCK or block * LEAST_PERIODS <= longest:
        whole = n // block * block
        # a block can recur within twice its length only if each of its words does
        starts = np.flatnonzero(again[:whole].reshape(-1, block).max(axis=1) < 2 * block) * block
        seeds.append(_occurrences(residue, starts, block, block))
        if block == _SMALLEST_BLOCK:
            seeds.append(_occurrences(residue, starts, block, 0))
        block *= 2
    place, distance = np.concatenate(seeds).T
    if not len(place):
        return np.zeros((0, 3), np.int64)
    start, end = _extended(own, place, distance)
    runs = np.stack([start, end + distance - start, distance], axis=1)
    runs = np.unique(runs[(runs[:, 1] >= LEAST_LENGTH) & (runs[:, 1] >= LEAST_PERIODS * distance)], axis=0)
    return _exact(own, runs)


def _exact(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The true runs among some found by hashes, compared word by word; of one stretch, the one with least period."""
    kept, last = [], None
    for start, length, period in runs.tolist():
        if (start, length) == last:
            continue  # a multiple of the period before
        same = words[start:start + length - period] == words[start + period:start + length]
        if same.all():
            kept.append((start, length, period))
            last = start, length
            continue
        same = words[:-period] == words[period:]  # different stretches had one hash: look at all places
        edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
        kept += [(i, j + period - i, period) for i, j in edges.reshape(-1, 2).tolist()
                 if j + period - i >= max(LEAST_LENGTH, LEAST_PERIODS * period)]
    least: dict[tuple[int, int], int] = {}
    for start, length, period in sorted(kept):
        least.setdefault((start, length), period)
    return np.array([(*stretch, period) for stretch, period in least.items()], np.int64).reshape(-1, 3)


def _next_distance(words: np.ndarray) -> np.ndarray:
    """How far each word's next occurrence is; a large number if there is none."""
    order = np.argsort(words, kind="stable")
    distance = np.full(len(words), np.iinfo(np.int64).max)
    same = words[order[1:]] == words[order[:-1]]
    distance[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return distance


def _occurrences(words: np.ndarray, starts: np.ndarray, block: int, nearest: int) -> np.ndarray:
    """Where blocks occur again at distances from ``nearest`` on, below ``nearest`` + ``block``: rows (start, distance)."""
    width, found = 2 * block, [np.zeros((0, 2), np.int64)]
    for i in range(0, len(starts), max(1, _BATCH // width)):
        at = starts[i:i + max(1, _BATCH // width), None]
        reach = at + nearest + np.arange(width)
        window = words[np.minimum(reach, len(words) - 1)]
        own = np.zeros((len(at), width), np.uint64)
        own[:, 0] = words[at[:, 0]]
        own[:, width - block + 1:] = words[at + np.arange(block - 1, 0, -1)]  # reversed, so products shift along
        product = inverse_transform(transform(own) * transform(window) % _PRIME)[:, :block]
        squares = np.concatenate([np.zeros((len(at), 1), np.uint64), np.cumsum(window * window % _PRIME, axis=1)], axis=1)
        both = (squares[:, block:width] - squares[:, :block]) + (own * own % _PRIME).sum(axis=1, keepdims=True)
        equal = (both + 2 * (_PRIME - product)) % _PRIME == 0
        equal &= reach[:, block - 1:width - 1] < len(words)
        first = equal.copy()  # blocks side by side that recur at one distance are part of one stretch
        first[1:] &= ~(equal[:-1] & (np.diff(at, axis=0) == block))
        row, shift = np.nonzero(first)
        found.append(np.stack([at[row, 0], shift + nearest], axis=1)[shift + nearest > 0])
    return np.concatenate(found)


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order 2 * half."""
    prime = int(_PRIME)
    root = pow(_GENERATOR, (prime - 1) // (2 * half), prime)
    root = pow(root, -1, prime) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), prime)) % _PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row (of a power of two places), in bit-reversed order."""
    shape, half = rows.shape, rows.shape[1] // 2
    while half:
        pairs = rows.reshape(-1, 2, half)
        left, right = pairs[:, 0], pairs[:, 1]
        rows = np.stack([(left + right) % _PRIME, (left + _PRIME - right) * _roots(half, False) % _PRIME], axis=1)
        half //= 2
    return rows.reshape(shape)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows that ``transform`` turned into these."""
    shape, half = rows.shape, 1
    while half < shape[1]:
        pairs = rows.reshape(-1, 2, half)
        left, right = pairs[:, 0], pairs[:, 1] * _roots(half, True) % _PRIME
        rows = np.stack([(left + right) % _PRIME, (left + _PRIME - right) % _PRIME], axis=1)
        half *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, int(_PRIME))) % _PRIME


def _extended(words: np.ndarray, place: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest stretch around each place in which words equal those at the given distance, as start and end.

    Stretches are measured by hashes of prefixes, so they may come out too long, but never too short.
    """
    n = len(words)
    powers = np.full(n + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:n])])

    def equal(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        near, far = prefix[end] - prefix[start], prefix[end + distance] - prefix[start + distance]
        return near * powers[distance] == far

    start, end = place.copy(), place.copy()
    step = 1 << max(0, n.bit_length() - 1)
    while step:
        up = np.minimum(end + step, n - distance)
        end = np.where(equal(place, up), up, end)
        down = np.maximum(start - step, 0)
        start = np.where(equal(down, place), down, start)
        step //= 2
    return start, end
