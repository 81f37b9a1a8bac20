"""Search for benchmark passages in a corpus: a set join on word shingles that only looks at the rarest ones.

Every passage of ten consecutive item words counts. A document that contains it has all of its three-word shingles, so
it is enough to join on one: the one that is rarest in the corpus. Few documents have it, wherever the passage begins
with common words. The shingle's places in passage and document say where the passage would start; if it fits into the
text there, its words are compared.

Documents are only ever filtered by bit tables of a fixed size, so nothing that is sent to every task grows with the
corpus or the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import settle
from strata.llm.text import ngram_hashes, text_chunks, word_hashes

WINDOW = 10
SHINGLE = 3
_BITS = 27  # of a shingle's hash, so a bit table has 16 MB
_AROUND = WINDOW - SHINGLE  # words before and after a shingle that a passage around it can have
_LETTERS = np.full(256, ord(" "), np.uint8)  # ASCII letters and digits and all other characters are parts of words
for _span in (range(48, 58), range(65, 91), range(97, 123), range(128, 256)):
    _LETTERS[_span] = _span


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Count the words of each document that lie in passages of benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item's passages are its
    runs of ten words; an item with fewer words is one passage, and one without words has none. Returns a row per
    document: (doc_id, n_words, n_hit, n_items, items_sha256, contaminated), with the words inside any passage, the
    number of items that have a passage there, and the checksum of their ids, sorted as strings and joined by commas.
    A null text has no words. Rows with the same item_id are one item; a null item_id is listed as an empty one.
    """
    passages = settle(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                                       F.col("text").cast("string").alias("text"))
                      .mapInArrow(_passages, "item_id string, passage long, words array<int>, shingles array<long>"), "passages")
    distinct = passages.groupBy("passage").agg(F.first("words").alias("words"), F.first("shingles").alias("shingles"))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    prefixes = settle(_rarest(distinct, texts), "prefixes")
    lengths = sorted(r[0] for r in prefixes.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect())
    bits = documents.sparkSession.sparkContext.broadcast(_bit_table(prefixes.select("shingle")))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    scanned = settle(texts.mapInArrow(
        lambda batches: _candidates(batches, lengths, bits.value),
        f"doc_id {id_type}, n_words long, places array<struct<shingle: long, at: long, around: array<int>>>")
        .withColumn("row", F.monotonically_increasing_id()), "candidates")

    place = scanned.where(F.size("places") > 0).select("row", "n_words", F.explode("places").alias("p")).select(
        "row", "n_words", "p.*")
    size, start = F.size("words"), F.col("at") - F.col("offset")
    words = F.slice("around", _AROUND + 1 - F.col("offset"), size)
    hits = settle(place.join(prefixes.withColumnRenamed("shingle", "_shingle"), F.col("shingle") == F.col("_shingle"))
                  .where((start >= 0) & (start + size <= F.col("n_words")))
                  .where((size <= SHINGLE) | (words == F.col("words")))
                  .select("row", start.alias("start"), (start + size).alias("end"), "passage"), "hits")
    found = settle(hits.groupBy("row").agg(
        _covered(F.array_sort(F.collect_set(F.struct("start", "end")))).alias("n_hit"),
        F.array_sort(F.collect_set("passage")).alias("passages")), "hit-documents")
    items = _items(found.select("passages").distinct(), passages.select("passage", "item_id").distinct())
    found = found.join(items, "passages").select(F.col("row").alias("_row"), "n_hit", "n_items", "items_sha256")
    return scanned.join(found, F.col("row") == F.col("_row"), "left").select(
        "doc_id", "n_words", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_hit", "n_items")],
        F.coalesce(F.col("items_sha256"), F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def _rarest(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Each passage with its ``shingle`` that the texts have least often, and that one's ``offset`` in it.

    A passage with a shingle that no text has is nowhere, and left out.
    """
    shingles = passages.select("passage", F.posexplode("shingles").alias("offset", "shingle"))
    lengths = sorted(r[0] for r in passages.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect())
    bits = texts.sparkSession.sparkContext.broadcast(_bit_table(shingles.select("shingle")))
    counts = (texts.select("text").mapInArrow(lambda batches: _counted(batches, lengths, bits.value), "counted long, n long")
              .groupBy("counted").agg(F.sum("n").alias("n")))
    least = (shingles.join(counts, F.col("shingle") == F.col("counted"), "left").groupBy("passage")
             .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("least"))
             .where("least.n > 0").select(F.col("passage").alias("_passage"), "least.shingle", "least.offset"))
    return passages.join(least, F.col("passage") == F.col("_passage")).select("passage", "words", "shingle", "offset")


def _bit_table(hashes: DataFrame) -> np.ndarray:
    """A table with a bit set for the first bits of each hash; at most 2**21 numbers reach the driver."""
    slot = F.shiftrightunsigned(hashes.columns[0], 64 - _BITS)
    words = (hashes.groupBy(F.shiftright(slot, 6).alias("at"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({hashes.columns[0]}, {64 - _BITS}) & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << _BITS - 6, np.uint64)
    table[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return table


def _covered(spans: Column) -> Column:
    """How many places some sorted (start, end) spans cover together."""
    nothing = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, nothing, lambda last, span: F.struct(
        F.greatest(last.end, span.end).alias("end"),
        (last.n + F.greatest(F.lit(0), span.end - F.greatest(last.end, span.start))).alias("n")), lambda last: last.n)


def _items(sets: DataFrame, owners: DataFrame) -> DataFrame:
    """Number and checksum of the items that own any passage of a set; documents with equal sets share the work."""
    return (sets.select("passages", F.explode("passages").alias("passage")).join(owners, "passage")
            .groupBy("passages").agg(F.array_sort(F.collect_set("item_id")).alias("ids"))
            .select("passages", F.size("ids").alias("n_items"), F.sha2(F.array_join("ids", ","), 256).alias("items_sha256")))


def _hashed(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts: (first row, end row, word hashes, offsets of each text's words)."""
    for row, end, data, offsets in text_chunks(batch.column("text")):
        yield row, end, *word_hashes(_LETTERS[data], offsets)


def _shingles(words: np.ndarray, bounds: np.ndarray, length: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles whose bit is set: their hashes and the places of their first words."""
    hashes, ends = ngram_hashes(words, bounds, length)
    slot = hashes >> np.uint64(64 - _BITS)
    known = np.flatnonzero(bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1))
    owner = np.searchsorted(ends, known, "right") - 1
    return hashes[known], known - ends[owner] + bounds[owner]


def _counted(batches: Iterator[pa.RecordBatch], lengths: Sequence[int], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words, bounds in _hashed(batch):
            for length in lengths:
                shingle, n = np.unique(_shingles(words, bounds, length, bits)[0], return_counts=True)
                yield pa.record_batch([pa.array(shingle.view(np.int64)), pa.array(n)], ["counted", "n"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, words, bounds in _hashed(batch):
            rows = []
            for i in np.flatnonzero(np.diff(bounds)).tolist():
                own = words[bounds[i]:bounds[i + 1]]
                item, all_of_it = batch.column("item_id")[row + i].as_py(), np.array([0, len(own)])
                size = min(WINDOW, len(own))
                shingles = ngram_hashes(own, all_of_it, min(SHINGLE, size))[0].view(np.int64)
                short = _short(own)
                for at, passage in enumerate(ngram_hashes(own, all_of_it, size)[0].view(np.int64).tolist()):
                    rows.append((item, passage, short[at:at + size], shingles[at:at + max(1, size - SHINGLE + 1)]))
            if rows:
                yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], ["item_id", "passage", "words", "shingles"])


def _short(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _candidates(batches: Iterator[pa.RecordBatch], lengths: Sequence[int], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document with the places of its shingles that may be a passage's rarest, and the words around them."""
    for batch in batches:
        for row, end, words, bounds in _hashed(batch):
            found = [(*_shingles(words, bounds, length, bits), length) for length in lengths]
            shingle = np.concatenate([np.zeros(0, np.uint64), *(x[0] for x in found)])
            at = np.concatenate([np.zeros(0, np.int64), *(x[1] for x in found)])
            width = np.concatenate([np.zeros(0, np.int64), *(
                np.full(len(x[0]), WINDOW + _AROUND if x[2] == SHINGLE else 0) for x in found)])  # a shorter one is the passage
            order = np.argsort(at, kind="stable")
            shingle, at, width = shingle[order], at[order], width[order]
            ends = np.concatenate([[0], np.cumsum(width)])
            near = np.repeat(at - _AROUND - ends[:-1], width) + np.arange(ends[-1])
            around = _short(words)[np.clip(near, 0, max(0, len(words) - 1))]
            first = np.searchsorted(at, bounds)
            inside = at - np.repeat(bounds[:-1], np.diff(first))
            places = pa.StructArray.from_arrays(
                [pa.array(shingle.view(np.int64)), pa.array(inside),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(around))], ["shingle", "at", "around"])
            yield pa.record_batch([batch.column("doc_id").slice(row, end - row), pa.array(np.diff(bounds)),
                                   pa.ListArray.from_arrays(pa.array(first, pa.int32()), places)],
                                  ["doc_id", "n_words", "places"])
