"""Set-similarity join of documents on word n-grams, with signatures from partitions of the feature domain.

Two documents link when the Jaccard similarity of their sets of distinct five-word shingles reaches 0.75.
Documents are placed in bands of about equal set size, each with its own partitioning of the shingle domain by
hash. A signature is what a document's set holds in one enumerated part. Sets that are similar enough differ in
few shingles, so they agree on the whole content of many parts; sets that merely share a passage rarely do.

The join runs in four steps, none of which forms all pairs of a group:

1. one pass over the texts writes each document's set size, set digest, signatures and a 64-cell sketch;
2. documents with equal sets become one class; class representatives that share a signature are compared by
   sketch within sorted runs, which yields clusters of possibly similar documents;
3. the sets of clustered documents, and only those, meet within their cluster and are compared exactly;
4. the links found are closed into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import Forest, connected_components
from strata.llm.tables import settle, small_side
from strata.llm.text import mix, segment_sum, shingle_sets, text_chunks

PERCENT = 75  # least similarity of two linked sets
SIGNATURES = 24  # enumerated parts per band; a pair at the threshold misses all of them with chance 2e-6
CELLS = 64  # cells of the sketch that screens candidates
AGREEING = 4  # cells of each group that must agree where a signature is very common
RUN = 4096  # longest run of one signature compared pair by pair
CLUSTER_DOCS, CLUSTER_SHINGLES = 2500, 2_000_000  # most that one task compares exactly at once

_PROFILE = "doc_id long, n_shingles long, digest_a long, digest_b long, sketch binary, signatures array<long>"


def ngram_components(documents: DataFrame, words: int = 5) -> DataFrame:
    """Link documents by shingle similarity: (doc_id, n_shingles, component_id), one row per input row.

    ``component_id`` is the smallest doc_id reachable by links. A document with fewer than ``words`` words has
    its whole word sequence as its one shingle. A document without text or words has an empty set and is linked
    with nothing, and so is a row without doc_id, whose component is null. Repeated rows are returned as often
    as they come. Other columns of ``documents`` are ignored.
    """
    profiles = settle(documents.select("doc_id", F.col("text").cast("string").alias("text"))
                      .mapInArrow(lambda batches: _profiles(batches, words), _PROFILE), "ngram-profiles")
    classes = settle(profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
                     .groupBy("digest_a", "digest_b", "n_shingles")
                     .agg(F.min_by(F.struct("doc_id", "sketch", "signatures"), "doc_id").alias("first"))
                     .select(F.col("digest_a").alias("a"), F.col("digest_b").alias("b"),
                             F.col("n_shingles").alias("n"), "first.*"), "ngram-classes")
    clusters = connected_components(_candidates(classes), "ngram-clusters")
    links = _verified(documents, classes, clusters, words)
    components = connected_components(links, "ngram-components")
    named = (classes.select("a", "b", "doc_id")
             .join(components, F.col("doc_id") == F.col("node"), "left")
             .select("a", "b", F.coalesce("component", "doc_id").alias("component_id")))
    return (profiles.join(named, (profiles.digest_a == named.a) & (profiles.digest_b == named.b)
                          & (profiles.n_shingles > 0) & profiles.doc_id.isNotNull(), "left")
            .select(profiles.doc_id, "n_shingles", F.coalesce("component_id", profiles.doc_id).alias("component_id")))


def _profiles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            sets, bounds = shingle_sets(data, offsets, words)
            a = segment_sum(mix(sets), bounds).view(np.int64)
            b = segment_sum(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), bounds).view(np.int64)
            keys, key_bounds = signatures(sets, bounds)
            yield pa.record_batch([
                batch.column("doc_id").slice(first, end - first), pa.array(np.diff(bounds)), pa.array(a), pa.array(b),
                pa.array([row.tobytes() for row in sketches(sets, bounds)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(key_bounds, pa.int32()), pa.array(keys.view(np.int64))),
            ], ["doc_id", "n_shingles", "digest_a", "digest_b", "sketch", "signatures"])


def signatures(sets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set, and their offsets.

    The band of sizes [l, 2l) splits the domain into l / 1.5 parts, of which the first ``SIGNATURES`` are
    enumerated; bands of small sets, with fewer parts, enumerate several partitionings. A partner may be larger
    by a third, so a set near the top of its band also signs for the next one.
    """
    sizes = np.diff(bounds)
    own = np.where(sizes > 0, np.log2(np.maximum(sizes, 1)).astype(int), -1)
    above = np.where(sizes > 0, np.log2(np.maximum(sizes * 100 // PERCENT, 1)).astype(int), -1)
    keys, owners = [], []
    for band in range(max(own.max(initial=-1), above.max(initial=-1)) + 1):
        docs = np.flatnonzero((own == band) | (above == band))
        if not len(docs):
            continue
        lengths = sizes[docs]
        at = np.repeat(bounds[:-1][docs] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        items = sets[at + np.arange(lengths.sum())]
        owner = np.repeat(docs, lengths)
        parts = max(2, int(np.ceil(2**band / 1.5)))
        for turn in range(-(-SIGNATURES // parts)):
            hashed = mix(items + np.uint64((turn + 1) * 0x632BE59BD9B4E019 % 2**64))
            part = (hashed >> np.uint64(20)) % np.uint64(parts)
            taken = np.flatnonzero(part < SIGNATURES)
            cell = owner[taken] * SIGNATURES + part[taken].astype(np.int64)
            order = np.argsort(cell, kind="stable")
            cell, content = cell[order], hashed[taken][order]
            heads = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else cell
            if len(heads):
                place = np.uint64(band << 20 | turn << 10) + (cell[heads] % SIGNATURES).astype(np.uint64)
                keys.append(mix(np.add.reduceat(content, heads) ^ mix(place)))
                owners.append(cell[heads] // SIGNATURES)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return keys[order], np.searchsorted(owners[order], np.arange(len(bounds)))


def sketches(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per set, one byte for each of ``CELLS`` ranges of the hash domain: from its least hash there, 0 if none."""
    out = np.zeros((len(bounds) - 1, CELLS), np.uint8)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    cell = (sets >> np.uint64(46)).astype(np.int64)
    if len(sets):
        least = np.concatenate([[True], (cell[1:] != cell[:-1]) | (owner[1:] != owner[:-1])])
        out[owner[least], cell[least]] = (mix(sets[least]) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    return out


def alike(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether two sets with these sketches may reach the threshold; only 5 sigma events are turned away."""
    used = ((left | right) != 0).sum(axis=1)
    same = ((left == right) & (left != 0)).sum(axis=1)
    share = PERCENT / 100
    return same >= used * share - 5 * np.sqrt(used * share * (1 - share)) - 1


def _candidates(classes: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all representatives whose sketches allow a link and that share a signature.

    Signatures that a sample shows to be very common, such as that of a line on a third of all pages, are
    refined: their documents meet only where one of 64 groups of sketch cells agrees too, as it did for each of 80,000 random
    pairs at the threshold. Where even that leaves a long run, its
    documents are near copies for the most part, and a chain of pairs connects them for the exact comparison.
    """
    rows = classes.select("doc_id", "sketch", F.explode("signatures").alias("key"))
    total = classes.count()
    if total > RUN:
        every = max(1, min(64, total // RUN))
        common = settle(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).groupBy("key").count()
                        .where(F.col("count") > RUN // every).select(F.col("key").alias("common")), "ngram-common")
        if not common.isEmpty():
            common = small_side(common)
            refined = (rows.join(common, rows.key == common.common, "left_semi")
                       .mapInArrow(_refined, "doc_id long, sketch binary, key long"))
            rows = rows.join(common, rows.key == common.common, "left_anti").union(refined)
    return (rows.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_compared_runs, "a long, b long"))


def _refined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row by 64 rows whose keys also hold some cells of the sketch."""
    picks = np.random.default_rng(5).permuted(np.tile(np.arange(CELLS), (64, 1)), axis=1)[:, :AGREEING]
    for batch in batches:
        for at in range(0, len(batch), 4096):
            part = batch.slice(at, 4096)
            codes = _codes(part.column("sketch")).astype(np.uint64)
            key = part.column("key").to_numpy().view(np.uint64)
            keys = np.empty((len(part), 64), np.uint64)
            for i, cells in enumerate(picks):
                keys[:, i] = mix(key + np.uint64(i) + mix(codes[:, cells] @ (np.uint64(256) ** np.arange(AGREEING, dtype=np.uint64))))
            rows = pa.array(np.repeat(np.arange(len(part)), 64))
            yield pa.record_batch([part.column("doc_id").take(rows), part.column("sketch").take(rows),
                                   pa.array(keys.ravel().view(np.int64))], ["doc_id", "sketch", "key"])


def _codes(sketch: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketch.to_pylist()), np.uint8).reshape(-1, CELLS)


def _compared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each run of equal keys; a batch's last run waits for the next batch."""
    key, ids, codes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, CELLS), np.uint8)
    chained = None  # key of a run too long to hold, whose rows are chained as they pass
    for batch in batches:
        if not len(batch):
            continue
        key = np.concatenate([key, batch.column("key").to_numpy()])
        ids = np.concatenate([ids, batch.column("doc_id").to_numpy()])
        codes = np.concatenate([codes, _codes(batch.column("sketch"))])
        done = int(np.searchsorted(key, key[-1]))
        if len(key) - done > RUN:
            yield _run_links(key, ids, codes, key[-1])
            chained, done = key[-1], len(key) - 1
        else:
            yield _run_links(key[:done], ids[:done], codes[:done], chained)
        key, ids, codes = key[done:], ids[done:], codes[done:]
    yield _run_links(key, ids, codes, chained)


def _run_links(key: np.ndarray, ids: np.ndarray, codes: np.ndarray, chained: int | None) -> pa.RecordBatch:
    forest = Forest(len(key))
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    lengths = np.diff(np.append(heads, len(key)))
    left_in_run = np.repeat(heads + lengths, lengths) - np.arange(len(key)) - 1
    long_run = np.repeat(lengths > RUN, lengths) | (key == chained if chained is not None else False)
    in_chain = np.flatnonzero(long_run & (left_in_run > 0))
    forest.add(in_chain, in_chain + 1)
    at = np.flatnonzero(~long_run & (left_in_run > 0))
    step = 1
    while len(at):
        for part in np.array_split(at, -(-len(at) // 50_000)):
            hit = part[alike(codes[part], codes[part + step])]
            forest.add(hit, hit + step)
        step += 1
        at = at[left_in_run[at] >= step]
    pairs = np.array(forest.pairs, np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])


def _verified(documents: DataFrame, classes: DataFrame, clusters: DataFrame, words: int) -> DataFrame:
    """Exact links within each cluster, as pairs (a, b) that connect what all links connect."""
    clusters = clusters.union(clusters.select(F.col("component").alias("node"), "component").distinct())
    members = clusters.join(classes, clusters.node == classes.doc_id).select("node", "component", "n")
    blocks = members.groupBy(F.col("component").alias("cluster")).agg(
        F.greatest(F.ceil(F.count("*") / CLUSTER_DOCS), F.ceil(F.sum("n") / CLUSTER_SHINGLES)).alias("blocks"))
    members = settle(members.join(blocks, members.component == blocks.cluster)
                     .select("node", "cluster", "blocks"), "ngram-members")
    chosen = small_side(members)
    sets = (documents.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text"))
            .join(chosen, F.col("doc_id") == chosen.node)
            .select("doc_id", "cluster", "blocks", "text")
            .mapInArrow(lambda batches: _sets(batches, words),
                        "doc_id long, cluster long, blocks long, shingles array<long>"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    partners = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != block))
    return (sets.withColumn("partner", F.explode(partners))
            .withColumn("low", F.least(block, "partner")).withColumn("high", F.greatest(block, "partner"))
            .groupBy("cluster", "low", "high").applyInArrow(_exact_links, "a long, b long"))


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            sets, bounds = shingle_sets(data, offsets, words)
            rows = [batch.column(c).slice(first, end - first) for c in ("doc_id", "cluster", "blocks")]
            yield pa.record_batch([*rows, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                                   pa.array(sets.view(np.int64)))],
                                  ["doc_id", "cluster", "blocks", "shingles"])


def _exact_links(group: pa.Table) -> pa.Table:
    """Compare all sets of one group by the sizes of their intersections."""
    ids = group.column("doc_id").to_numpy()
    shingles = group.column("shingles").combine_chunks()
    sizes = np.asarray(shingles.value_lengths().to_numpy(zero_copy_only=False), np.int64)
    left, right = linked_pairs(shingles.flatten().to_numpy(), sizes)
    return pa.table({"a": ids[left], "b": ids[right]})


def linked_pairs(items: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of pairs that connect all sets whose similarity reaches the threshold.

    Only items that several sets hold can count towards an intersection, so the membership matrix keeps those
    alone; it is multiplied with itself in slices of bounded width.
    """
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    fresh = np.concatenate([[True], items[1:] != items[:-1]]) if len(items) else np.zeros(0, bool)
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1 if len(items) else fresh
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1] if len(column) else column
    forest = Forest(n)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, 8_000_000 // max(n, 1)))
    starts = np.searchsorted(column, np.arange(0, columns + width, width))
    common = np.zeros((n, n), np.float32)
    for i, j in zip(starts[:-1], starts[1:], strict=True):
        part = np.zeros((n, width), np.float32)
        part[owner[i:j], column[i:j] % width] = 1
        common += part @ part.T
    for first in range(0, n, 256):
        row = common[first:first + 256]
        union = sizes[first:first + 256, None] + sizes[None] - row
        left, right = np.nonzero((100 * row >= PERCENT * union) & (union > 0))
        later = left + first < right
        forest.add(left[later] + first, right[later])
    pairs = np.array(forest.pairs, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]
