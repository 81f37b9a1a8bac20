"""Packing of tokenized documents into training sequences of fixed length by minimum bin slack.

How documents fit together depends on their lengths alone, of which there are at most as many as a sequence has
tokens. So the packing is planned on the histogram of lengths: for each sequence a bitset subset-sum search over
the lengths still available finds the fullest combination, which is used as often as the histogram allows and then
removed. Every pattern uses up a length, so there are no more patterns than lengths. Spark then numbers the
documents of each length and reads each one's place off the plan.

Where documents have an order to keep, runs of it are packed one by one, each by a plan of its own.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import running_total, settle, small_side
from strata.llm.text import text_chunks, word_hashes, word_starts

LENGTH = 4096
END_TOKEN = 1
RUN_TOKENS = 1 << 19  # tokens that are packed together where an order is kept
SLOTS_PER_STRETCH = 64
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(documents: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Tokenize and pack: (doc_id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece.

    Each text's tokens by the tokenizer file ``tokenizer``, followed by an end token, are cut into pieces of
    ``length`` tokens; the last piece may be shorter. Pieces fill sequences of at most ``length`` tokens without
    gaps. ``start`` counts the document's tokens before the piece, ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit numbers, and ``offset`` is its place in the sequence. A null text counts as empty and
    yields its end token alone; repeated rows are packed as often as they come.
    """
    pieces = settle(_tokenized(documents, tokenizer, length), "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())  # at most ``length`` rows
    plan = plan_sequences(histogram, length)
    numbered = running_total(pieces.withColumn("one", F.lit(1)), "length", ["doc_id", "piece"], "one", "rank")
    return numbered.drop("one").mapInArrow(
        lambda batches: _placed(batches, plan), f"{_PIECE}, sequence_id long, offset long")


def pack_in_order(documents: DataFrame, slots: DataFrame, tokenizer: str, length: int = LENGTH,
                  run_tokens: int = RUN_TOKENS) -> DataFrame:
    """Tokenize and pack as ``pack_documents`` does, but keep the order of ``slots`` (doc_id, slot; each doc_id once).

    Consecutive slots with about ``run_tokens`` tokens make a run. Each run fills sequences of its own, which follow
    those of the run before and are in random order among themselves, so a stretch of sequences holds the mix of
    documents that its slots have. A run with far more tokens, as from one endless text, is dealt into several.
    """
    slots = slots.select(F.col("doc_id").alias("_id"), F.floor(F.col("slot") / SLOTS_PER_STRETCH).alias("_stretch"))
    pieces = settle(_tokenized(documents, tokenizer, length)
                    .join(slots, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id"), "placed-pieces")
    earlier = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    runs = settle(
        pieces.groupBy(F.col("_stretch").alias("_of")).agg(F.sum("length").alias("_tokens"))
        .withColumn("_run", F.floor(F.coalesce(F.sum("_tokens").over(earlier("_of")), F.lit(0)) / run_tokens))
        .withColumn("_parts", F.ceil(F.sum("_tokens").over(Window.partitionBy("_run")) / (2 * run_tokens))), "runs")
    packed = settle(
        pieces.join(small_side(runs), F.col("_stretch") == F.col("_of"))
        .withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.col("_parts")))
        .select("_run", "_part", "doc_id", "piece", "start", "length", "ids_crc32").groupBy("_run", "_part")
        .applyInArrow(lambda run: _packed_run(run, length),
                      f"_run long, _part long, {_PIECE}, sequence_id long, offset long"), "packed-runs")
    firsts = (packed.groupBy(F.col("_run").alias("_r"), F.col("_part").alias("_p"))
              .agg((F.max("sequence_id") + 1).alias("_sequences"))
              .select("_r", "_p", F.coalesce(F.sum("_sequences").over(earlier("_r", "_p")), F.lit(0)).alias("_first")))
    return (packed.join(small_side(settle(firsts, "first-sequences")),
                        (F.col("_run") == F.col("_r")) & (F.col("_part") == F.col("_p")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("_first") + F.col("sequence_id")).alias("sequence_id"), "offset"))


def plan_sequences(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces, as rows (length, first rank, first sequence, pieces per sequence, offset).

    The pieces of a length are taken by rank: each row places those from its first rank on, so many in each
    sequence from its first sequence on, side by side from its offset.
    """
    left = {size: n for size, n in histogram.items() if n}
    lengths = sorted(left, reverse=True)
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while lengths:
        pattern = fullest(lengths, left, capacity)
        times = min(left[size] // n for size, n in pattern.items())
        offset = 0
        for size, n in pattern.items():
            rows.append((size, used[size], sequence, n, offset))
            offset += n * size
            used[size] += n * times
            left[size] -= n * times
        sequence += times
        lengths = [size for size in lengths if left[size]]
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def fullest(lengths: list[int], left: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination with the longest piece left and the least slack, as pieces per length."""
    pattern = {lengths[0]: 1}
    room = capacity - lengths[0]
    full = (1 << room + 1) - 1
    reach, steps = 1, []  # bit s of reach: some combination of the pieces so far adds up to s
    for size in lengths:
        if reach >> room & 1:
            break
        copies = min(left[size] - (size == lengths[0]), room // size)
        while copies > 0 and not reach >> room & 1:
            steps.append((size, reach))
            grown = (reach | reach << size) & full
            copies = copies - 1 if grown != reach else 0
            reach = grown
    total = reach.bit_length() - 1
    for size, before in reversed(steps):
        if not before >> total & 1:
            pattern[size] = pattern.get(size, 0) + 1
            total -= size
    return pattern


def _places(size: np.ndarray, rank: np.ndarray, plan: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and ranks."""
    lo = np.searchsorted(plan[:, 0], size)
    hi = np.searchsorted(plan[:, 0], size, "right")
    while (far := hi - lo > 1).any():  # the last row of that length whose first rank is not above the rank
        middle = (lo + hi) // 2
        up = far & (plan[np.minimum(middle, len(plan) - 1), 1] <= rank)
        lo, hi = np.where(up, middle, lo), np.where(far & ~up, middle, hi)
    _, first, sequence, per_sequence, offset = plan[lo].T if len(size) else np.zeros((5, 0), np.int64)
    turn = rank - first
    return sequence + turn // per_sequence, offset + turn % per_sequence * size


def _placed(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sequence, offset = _places(batch.column("length").to_numpy(), batch.column("rank").to_numpy(), plan)
        columns = {c: batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
        yield pa.record_batch(columns | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)})


def _packed_run(run: pa.Table, length: int) -> pa.Table:
    run = run.sort_by([(c, "ascending") for c in ("length", "ids_crc32", "doc_id", "piece")])
    size = run.column("length").to_numpy()
    lengths, first, counts = np.unique(size, return_index=True, return_counts=True)
    plan = plan_sequences(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), length)
    sequence, offset = _places(size, np.arange(len(size)) - np.repeat(first, counts), plan)
    order = np.random.default_rng(len(size)).permutation(sequence.max() + 1)  # a plan starts with the longest pieces
    return run.append_column("sequence_id", pa.array(order[sequence])).append_column("offset", pa.array(offset))


def _tokenized(documents: DataFrame, tokenizer: str, length: int) -> DataFrame:
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _pieces(batches, tokenizer, length), _PIECE)


class WordCoder:
    """Token ids of single words.

    Words of plain Latin letters, digits and punctuation go straight to the file's merges, several times faster than
    through the whole tokenizer; that needs a file which lower-cases, splits by a pattern and maps bytes. All other
    words, and all words of other files, take the full way.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        config = json.loads(self.tokenizer.to_str())
        steps = [x["type"] for part in ("normalizer", "pre_tokenizer") for x in
                 next((v for v in (config[part] or {}).values() if isinstance(v, list)), [])]
        self.plain = None
        if steps == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]:
            self.plain = regex.compile(r"[!-;=-~\u00a1-\u024f]+").fullmatch
            self.split = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        # printable bytes stand for themselves and the others for the characters from 256 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.shown = {b: b for b in printable} | {
            b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}
        self.merged = lru_cache(maxsize=200_000)(self._merged)

    def ids(self, word: str) -> list[int]:
        if self.plain is None or not self.plain(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        return [i for part in self.split(word.lower()) for i in self.merged(part)]

    def _merged(self, part: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(self.shown))]


class TextCoder:
    """Token ids of whole texts, from the ids of their words.

    The word tokenizers meant here lower-case, and never join text across white space, so a distinct word needs to
    be tokenized once. Ids of words seen before are found by the word's hash in a table of fixed size, where a newer
    word replaces an older one with the same place.
    """

    def __init__(self, path: str, places: int = 1 << 21, width: int = 8):
        self.coder = WordCoder(path)
        self.mask = np.uint64(places - 1)
        self.hash = np.zeros(places, np.uint64)
        self.count = np.zeros(places, np.uint8)
        self.known = np.zeros((places, width), np.uint16 if self.coder.tokenizer.get_vocab_size() < 1 << 16 else np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's offsets in them."""
        words, bounds = word_hashes(data, offsets)
        place = (words & self.mask).astype(np.int64)
        missing = np.flatnonzero(self.hash[place] != words)
        width = self.known.shape[1]
        sizes, table = self.count[place].astype(np.int64), self.known[place].astype(np.uint32)
        long_ids: list[tuple[int, np.ndarray]] = []
        if len(missing):
            starts = word_starts(data, offsets)
            ends = np.minimum(np.append(starts[1:], len(data)), offsets[np.searchsorted(offsets, starts, "right")])
            _, first, inverse = np.unique(words[missing], return_index=True, return_inverse=True)
            at = missing[first]
            raw = data.tobytes()
            new = [self.coder.ids(raw[i:j].strip(b" \t\n\v\f\r").decode())
                   for i, j in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            lengths = np.array([len(ids) for ids in new])
            fresh = np.zeros((len(new), width), np.uint32)
            for i, ids in enumerate(new):
                fresh[i, :min(width, len(ids))] = ids[:width]
            sizes[missing], table[missing] = lengths[inverse], fresh[inverse]
            short = np.flatnonzero(lengths <= width)
            spot = place[at[short]]
            self.hash[spot], self.count[spot], self.known[spot] = words[at[short]], lengths[short], fresh[short]
            long_ids = [(w, np.array(new[k], np.uint32)) for w, k in zip(missing.tolist(), inverse.tolist(), strict=True)
                        if lengths[k] > width]
        begins = np.concatenate([[0], np.cumsum(sizes)])
        within = np.arange(begins[-1]) - np.repeat(begins[:-1], sizes)
        ids = table[np.repeat(np.arange(len(words)), sizes), np.minimum(within, width - 1)]
        for word, own in long_ids:
            ids[begins[word]:begins[word + 1]] = own
        return ids, begins[bounds]


@lru_cache(maxsize=1)
def text_coder(path: str) -> TextCoder:
    """One coder for each Python worker process, so that its tasks share the words learned by earlier ones."""
    return TextCoder(path)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int) -> Iterator[pa.RecordBatch]:
    coder = text_coder(tokenizer)
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column("text")):
            rows = []
            ids, bounds = coder.encode(data, offsets)
            for doc_id, i, j in zip(batch.column("doc_id").slice(row, end - row).to_pylist(), bounds[:-1].tolist(),
                                    bounds[1:].tolist(), strict=True):
                own = np.append(ids[i:j], np.uint32(END_TOKEN)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), length)):
                    part = own[start:start + length]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            doc_ids, piece, start, size, crc = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(piece, pa.int32()),
                                   *(pa.array(x, pa.int64()) for x in (start, size, crc))],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])
