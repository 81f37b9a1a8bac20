"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by their projection on a random direction. Vectors close to a split
go to both sides, so near neighbours are seldom parted, and several trees make up for the rest. Vectors are
compared exactly within the leaves, and the links found are closed into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import Forest, connected_components
from strata.llm.tables import settle

COSINE = 0.95
TREES = 6
LEAF = 256  # vectors that a leaf has on average, before the overlap
LEAF_BLOCK = 2000  # most vectors of a leaf that one task compares at once
SAMPLE = 20_000  # about as many vectors are used to place the splits
SPILL = 1 / 3  # a node is left whole where a split would send a larger share of its vectors to both sides


@dataclass
class Tree:
    directions: np.ndarray  # one per level
    splits: list[np.ndarray]  # per level, where each of its nodes is split
    margin: float

    def leaves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf of every place the unit vectors reach."""
        rows, nodes = np.arange(len(units)), np.zeros(len(units), np.int64)
        for direction, splits in zip(self.directions, self.splits, strict=True):
            gap = (units @ direction)[rows] - splits[nodes]
            left, right = gap <= self.margin, gap >= -self.margin
            rows, nodes = (np.concatenate([rows[left], rows[right]]),
                           np.concatenate([2 * nodes[left], 2 * nodes[right] + 1]))
        return rows, nodes


def grow(units: np.ndarray, levels: int, cosine: float, seed: int) -> Tree:
    """Split a sample of unit vectors at the median of each node; a node without any is split at the level's.

    A dense group has no place to split: most of its vectors lie in the overlap of any. Such a node stays whole at that
    level, so its vectors are neither copied nor parted, and the next level's direction is tried on it.
    """
    rng = np.random.default_rng(seed)
    width = units.shape[1]
    directions = rng.normal(size=(levels, width))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    node, splits, margin = np.zeros(len(units), np.int64), [], 0.5 * np.sqrt((2 - 2 * cosine) / width)
    for level, direction in enumerate(directions):
        along = units @ direction
        at = np.full(1 << level, np.median(along))
        order = np.lexsort([along, node])
        first = np.searchsorted(node[order], np.arange(1 << level))
        size = np.bincount(node, minlength=1 << level)
        full = size > 0
        at[full] = along[order][(first + size // 2)[full]]
        both = np.bincount(node[np.abs(along - at[node]) <= margin], minlength=1 << level)
        at[(size > 2) & (both > SPILL * size)] = np.inf
        splits.append(at)
        node = 2 * node + (along > at[node])
    return Tree(directions, splits, margin)


def near_duplicates(vectors: DataFrame, cosine: float = COSINE, trees: int = TREES) -> DataFrame:
    """Link vectors by cosine similarity: (vec_id, n_links, component_id, kept), one row per input row.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest vec_id reachable by links
    and ``kept`` marks the vector that has it. A vector that is null, empty or zero, or holds a null or non-finite
    component, is linked with nothing; neither is one of another length. A row without vec_id takes no part: it has no
    links, a null component, and is kept. Repeated rows count as vectors of their own.

    Equal vectors are compared as one. The trees are placed by a bounded sample, but all vectors go through them.
    """
    marked = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).withColumn(
        "usable", F.coalesce(
            F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
            & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))
    digest = [F.xxhash64("embedding").alias("digest_a"), F.xxhash64(F.lit(1), "embedding").alias("digest_b")]
    rows = settle(marked.select("vec_id", "usable", "embedding", *digest), "vectors")
    classes = settle(rows.where("usable").groupBy("digest_a", "digest_b").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector")),
        "vector-classes")
    found = settle(_leaf_links(classes, cosine, trees), "vector-links")
    components = connected_components(found.where("a != b").select("a", "b"), "vector-components")
    links = found.groupBy(F.col("a").alias("of")).agg(F.sum("links").alias("links"))
    named = (classes.join(links, F.col("id") == F.col("of"), "left")
             .join(components, F.col("id") == F.col("node"), "left")
             .select(F.col("digest_a").alias("a"), F.col("digest_b").alias("b"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(named, (rows.digest_a == named.a) & (rows.digest_b == named.b) & rows.usable, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def _leaf_links(classes: DataFrame, cosine: float, trees: int) -> DataFrame:
    """Compare within leaves: rows (a, a, links found for a) and pairs (a, b, 0) that connect what is linked."""
    total = classes.count()
    levels = max(0, int(np.ceil(np.log2(max(1, total) / LEAF))))
    part = int(min(1.0, SAMPLE / max(1, total)) * 1_000_000)
    sample = classes.where(F.pmod("digest_a", F.lit(1_000_000)) < part).select("vector").collect()
    by_width: dict[int, list] = {}
    for (vector,) in sample:
        by_width.setdefault(len(vector), []).append(vector)
    forests = {}
    for width, chosen in by_width.items():
        units = np.array(chosen)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        forests[width] = [grow(units, levels, cosine, seed) for seed in range(trees)]
    placed = settle(classes.select("id", "copies", "vector").mapInArrow(
        lambda batches: _place(batches, forests),
        "leaf long, id long, copies long, vector array<double>, leaves array<long>"), "vector-leaves")
    sizes = placed.groupBy(F.col("leaf").alias("of")).agg(F.ceil(F.count("*") / LEAF_BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    return (placed.join(sizes, F.col("leaf") == F.col("of")).withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("of", "blocks", "other").groupBy("leaf", "low", "high")
            .applyInArrow(lambda group: _compare(group, cosine), "a long, b long, links long"))


def _place(batches: Iterator[pa.RecordBatch], forests: dict[int, list[Tree]]) -> Iterator[pa.RecordBatch]:
    """Repeat each vector for every leaf it reaches, with the list of all of them."""
    for batch in batches:
        vectors = batch.column("vector")
        widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            own = vectors.take(pa.array(at))
            units = own.flatten().to_numpy().reshape(-1, width)
            units = units / np.linalg.norm(units, axis=1, keepdims=True)
            rows, leaves = [np.arange(len(at))], [np.zeros(len(at), np.int64)]
            if width in forests:
                rows, leaves = zip(*(tree.leaves(units) for tree in forests[width]), strict=True)
            code = np.concatenate([leaf + (np.int64(width) << 40) + (np.int64(i) << 32)
                                   for i, leaf in enumerate(leaves)])
            rows = np.concatenate(rows)
            order = np.lexsort([code, rows])
            rows, code = rows[order], code[order]
            bounds = np.searchsorted(rows, np.arange(len(at) + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(code))
            for i in range(0, len(rows), 4096):
                some = pa.array(rows[i:i + 4096])
                mine = pa.array(at[rows[i:i + 4096]])
                yield pa.record_batch([pa.array(code[i:i + 4096]), batch.column("id").take(mine),
                                       batch.column("copies").take(mine), vectors.take(mine), lists.take(some)],
                                      ["leaf", "id", "copies", "vector", "leaves"])


def _compare(group: pa.Table, cosine: float) -> pa.Table:
    """Count each linked pair in the first leaf that its vectors share, and connect all linked ones."""
    ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
    leaf, apart = group.column("leaf")[0].as_py(), group.column("low")[0] != group.column("high")[0]
    vectors = group.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    earlier = _earlier_leaves(group.column("leaves").combine_chunks(), leaf)
    part = max(1, (1 << 24) // earlier.shape[1])
    forest, links = Forest(len(ids)), np.zeros(len(ids), np.int64)
    for first in range(0, len(ids), 512):
        near = vectors[first:first + 512] @ vectors.T / (norms[first:first + 512, None] * norms)
        left, right = np.nonzero(near >= cosine)
        left += first
        new = (left < right) & ((block[left] != block[right]) | (not apart))
        left, right = left[new], right[new]
        forest.add(left, right)
        for i in range(0, len(left), part):
            one, other = left[i:i + part], right[i:i + part]
            counted = ~(earlier[one] & earlier[other]).any(axis=1)
            np.add.at(links, one[counted], copies[other[counted]])
            np.add.at(links, other[counted], copies[one[counted]])
    pairs = np.array(forest.pairs, np.int64).reshape(-1, 2)
    some = np.flatnonzero(links)
    return pa.table({"a": np.concatenate([ids[some], ids[pairs[:, 0]]]), "b": np.concatenate([ids[some], ids[pairs[:, 1]]]),
                     "links": np.concatenate([links[some], np.zeros(len(pairs), np.int64)])})


def _earlier_leaves(leaves: pa.ListArray, leaf: int) -> np.ndarray:
    """One bit per vector and leaf before this one, for the leaves that hold several of these vectors."""
    codes = leaves.flatten().to_numpy()
    rows = np.repeat(np.arange(len(leaves)), leaves.value_lengths().to_numpy())
    rows, codes = rows[codes < leaf], codes[codes < leaf]
    _, column, size = np.unique(codes, return_inverse=True, return_counts=True)
    shared = size > 1
    place = np.cumsum(shared) - 1
    rows, column = rows[shared[column]], place[column[shared[column]]]
    bits = np.zeros((len(leaves), shared.sum() // 8 + 1), np.uint8)
    np.bitwise_or.at(bits, (rows, column >> 3), (1 << (column & 7)).astype(np.uint8))
    return bits
