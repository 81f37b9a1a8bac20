"""Importance resampling: pick raw documents in proportion to how much they read like a target text.

Two hashed n-gram models are counted, one over the target texts and one over all raw texts. A document's log
weight is the log ratio of the probabilities the two models give its words and word pairs. Adding Gumbel noise
to the log weights and keeping the k largest sums draws k documents without replacement by weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import settle, small_side
from strata.llm.text import ngram_hashes, segment_sum, text_chunks, word_hashes

BUCKETS = 10_000
NOMINAL_LENGTH = 100  # n-grams a document counts for, whatever its length


def importance_sample(documents: DataFrame, target_ids: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Weigh every document and draw a share of them: (doc_id, log_weight, sample_key, selected).

    ``target_ids`` has one column with the ids of the documents that make up the target text. ``log_weight``
    is the mean log ratio over a document's n-grams times ``NOMINAL_LENGTH``, so long documents are not
    favoured. A text that is null or has no word weighs 0. ``selected`` marks the ``fraction`` of rows with
    the largest ``sample_key`` and any that tie with the last of them. The noise comes from doc_id, so a rerun
    draws the same sample, and repeated rows share their fate. An empty target gives all documents weight 0.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    targets = small_side(settle(target_ids.toDF("target").where("target IS NOT NULL").distinct(), "target-ids"))
    marked = texts.join(targets, F.col("doc_id") == F.col("target"), "left").select(
        "text", F.col("target").isNotNull().alias("in_target"))
    counts = (marked.mapInArrow(_count, "bucket int, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect())
    model = np.zeros((2, BUCKETS))
    for bucket, raw, target in counts:
        model[:, bucket] = raw, target
    ratio = _log_ratio(*model)
    uniform = (F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = settle(texts.mapInArrow(lambda batches: _score(batches, ratio), "doc_id long, log_weight double")
                    .withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    least = kth_largest(scored, "sample_key", round(scored.count() * fraction))
    return scored.withColumn("selected", F.col("sample_key") >= F.lit(least))


def _log_ratio(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    if not target.sum():
        return np.zeros(BUCKETS)
    smooth = lambda n: np.log((n + 1) / (n.sum() + BUCKETS))
    return smooth(target) - smooth(raw)


def _buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words, then of the word pairs, with each text's offsets."""
    words, bounds = word_hashes(data, offsets)
    for n in (1, 2):
        grams, ends = ngram_hashes(words, bounds, n)
        yield ((grams >> np.uint64(32)) * np.uint64(BUCKETS) >> np.uint64(32)).astype(np.int32), ends


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        chosen = batch.column("in_target").to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_chunks(batch.column("text")):
            for buckets, ends in _buckets(data, offsets):
                counts[0] += np.bincount(buckets, minlength=BUCKETS)
                inside = np.repeat(chosen[first:end], np.diff(ends))
                counts[1] += np.bincount(buckets[inside], minlength=BUCKETS)
    seen = np.flatnonzero(counts[0])
    yield pa.record_batch([pa.array(seen, pa.int32()), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
                          ["bucket", "raw", "target"])


def _score(batches: Iterator[pa.RecordBatch], ratio: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            total, n = np.zeros(end - first), np.zeros(end - first)
            for buckets, ends in _buckets(data, offsets):
                total += segment_sum(ratio[buckets], ends)
                n += np.diff(ends)
            yield pa.record_batch([batch.column("doc_id").slice(first, end - first),
                                   pa.array(total / np.maximum(n, 1) * NOMINAL_LENGTH)], ["doc_id", "log_weight"])


def kth_largest(df: DataFrame, column: str, k: int, direct: int = 10_000) -> float:
    """The k-th largest value of a written table's column, exactly, without sorting the table.

    Counts in 1,000 equal ranges show which range holds it; that range is divided again until it has at most
    ``direct`` rows or a single value. k = 0 gives infinity.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if k <= 0 or low is None:
        return float("inf")
    while True:
        inside = df.where(F.col(column).between(low, high))
        step = (high - low) / 1000
        if step == 0 or low + step == low:
            return low
        cell = F.least(F.floor((F.col(column) - low) / step), F.lit(999))
        cells = inside.groupBy(cell.alias("cell")).agg(F.count("*").alias("n"), F.min(column).alias("low"),
                                                       F.max(column).alias("high")).collect()
        for _, n, low, high in sorted(cells, reverse=True):
            if k <= n:
                break
            k -= n
        if n <= direct:
            rows = df.where(F.col(column).between(low, high)).select(column).collect()
            return sorted((r[0] for r in rows), reverse=True)[k - 1]
