"""A Merkle manifest of a dataset: one hash tree per source and one over the sources.

The manifest is stored as aligned subtrees, one row each, with up to 4096 leaves. A row keeps its nodes in van Emde
Boas order: the tree is cut at half its height, the upper part comes first and the lower parts follow, each laid out
the same way. Nodes that a path visits together thus lie together at every size of page or cache line, and plain
arithmetic finds them. The roots of the subtrees are the leaves of the next ones, until each source has one root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import settle, small_side

FANOUT = 16
HEIGHT = 3  # of a stored subtree
LEAVES = FANOUT**HEIGHT
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_HEX = 64
_BLOCK = "tree string, block long, total long, nodes binary, node string"
_COLUMNS = ("tree", "block", "total", "nodes", "node")


@dataclass(frozen=True)
class Manifest:
    """The stored trees.

    ``leaves`` has each document's hash and its place in its source's tree, ``subroots`` each source's root and its place
    in the tree over the sources. ``sources`` and ``top`` hold the subtrees of these trees, the lowest first.
    """

    leaves: DataFrame
    subroots: DataFrame
    sources: list[DataFrame]
    top: list[DataFrame]
    root: str | None
    columns: Sequence[str]


def record_hash(columns: Sequence[str] = COLUMNS) -> Column:
    """SHA-256 of a row as text: each value as its UTF-8 byte count, a colon and itself, or ``-`` for a null."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def build_manifest(documents: DataFrame, columns: Sequence[str] = COLUMNS) -> Manifest:
    """Hash every row and build the trees over the rows of each source, by doc_id, and over the sources.

    Every 16 consecutive nodes become the hash of their digests as hex text, until one is left; the last run may be
    shorter. A null source is a source of its own; nulls come first among sources and ids. Rows with equal ids are
    ordered by their hash, so the root does not depend on the order of rows. An empty table has no root.
    """
    rows = settle(documents.select(F.col("source").cast("string").alias("tree"), "doc_id",
                                   record_hash(columns).alias("node")), "rows")
    leaves = _placed(rows, ["doc_id", "node"])
    sources = _stored(leaves)
    subroots = _placed(settle(_tops(sources).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"),
                              "subroots"), ["source"])
    top = _stored(subroots)
    root = _tops(top).first()
    return Manifest(leaves, subroots, sources, top, root and root["node"], columns)


def verify_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Check the present state of documents against a manifest, each from its own hash and the stored siblings.

    Returns a row per document of the manifest: (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified).
    ``proof_sha256`` is the hash of all siblings on the way to the root, and ``folded_root`` the root that follows from
    them and the document's present values. For a document that is gone it is null and ``verified`` is false. Of several
    documents with the same source and doc_id, the one with the smallest hash is checked.
    """
    present = (documents.select(F.col("source").cast("string").alias("_source"), F.col("doc_id").alias("_id"),
                                record_hash(manifest.columns).alias("_found"))
               .groupBy("_source", "_id").agg(F.min("_found").alias("found")))
    leaves = manifest.leaves.join(
        present, F.col("tree").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    start = documents.sparkSession.range(1).select(F.lit("").alias("_tree"), F.array().cast("array<string>").alias("path"))
    known = manifest.subroots.select(F.col("source").alias("_tree"), F.col("place").alias("_place"),
                                     F.col("node").alias("subroot"))
    paths = settle(known.join(_below(_descended(manifest.top, start)).select("place", "path"),
                              F.col("_place") == F.col("place")).select("_tree", "path", "subroot"), "source-paths")
    blocks = (_descended(manifest.sources, paths.select("_tree", "path"))
              .join(small_side(paths.select("_tree", "subroot")), F.col("tree").eqNullSafe(F.col("_tree"))))
    id_type = manifest.leaves.schema["doc_id"].dataType.simpleString()
    checked = (leaves.select("tree", _block(), "place", "doc_id", "node", "found").groupBy("tree", "block")
               .cogroup(blocks.select(*_COLUMNS, "path", "subroot").groupBy("tree", "block"))
               .applyInArrow(_checked, f"doc_id {id_type}, leaf string, subroot string, proof_sha256 string, folded_root string"))
    root = F.lit(manifest.root).cast("string")
    return checked.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                          F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))


def size(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(depth: int, place: np.ndarray, levels: int) -> np.ndarray:
    """Where a tree of so many levels, in van Emde Boas order, keeps the nodes at these places of a depth."""
    if levels == 1:
        return np.zeros_like(place)
    upper = levels // 2
    if depth < upper:
        return address(depth, place, upper)
    width = FANOUT**(depth - upper)
    return (size(upper) + place // width * size(levels - upper)
            + address(depth - upper, place % width, levels - upper))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """A written table's rows with their ``place`` (from 0) in their tree and the ``total`` of its rows.

    Rows are dealt by ranges, so a tree with a third of all rows is spread over many tasks.
    """
    by = ["tree", *order]
    laid = settle(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                  .withColumn("_at", F.monotonically_increasing_id()), "ordered")  # partition and row number
    part = F.shiftright("_at", 33)
    whole = Window.partitionBy("_tree")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (laid.groupBy(F.col("tree").alias("_tree"), part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .select("_tree", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                      F.sum("_n").over(whole).alias("total")))
    return (laid.join(small_side(settle(starts, "starts")), F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_part")))
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_tree", "_part", "_shift"))


def _block() -> Column:
    return F.floor(F.col("place") / LEAVES).cast("long").alias("block")


def _stored(nodes: DataFrame) -> list[DataFrame]:
    """Subtrees over nodes (tree, place, total, node), then over the roots of these, and so on up to one root a tree."""
    levels = []
    while True:
        blocks = settle(nodes.select("tree", _block(), "place", "total", "node").groupBy("tree", "block")
                        .applyInArrow(_grown, _BLOCK), "subtrees")
        levels.append(blocks)
        taller = blocks.where(F.col("total") > LEAVES)
        if taller.isEmpty():
            return levels
        nodes = taller.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / LEAVES).alias("total"), "node")


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree, as (tree, node)."""
    tops = [blocks.where(F.col("total") <= LEAVES).select("tree", "node") for blocks in levels]
    out = tops[0]
    for more in tops[1:]:
        out = out.union(more)
    return out


def _descended(levels: list[DataFrame], start: DataFrame) -> DataFrame:
    """The lowest subtrees, each with the ``path`` above its root; ``start`` has the one above each tree's root.

    A path lists, from the bottom up, the digests left and right of the node in its run.
    """
    reached = None
    for blocks in reversed(levels):
        heads = (blocks.where(F.col("total") <= LEAVES).join(start, F.col("tree").eqNullSafe(F.col("_tree")))
                 .select(*_COLUMNS, "path"))
        if reached is not None:
            inner = _below(reached).select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "path")
            heads = heads.union(blocks.where(F.col("total") > LEAVES).join(
                inner, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_place")))
                .select(*_COLUMNS, "path"))
        reached = settle(heads, "paths")
    return reached


def _below(blocks: DataFrame) -> DataFrame:
    """The path of each node at the bottom of some subtrees, as (tree, place, path)."""
    return blocks.groupBy("tree", "block").applyInArrow(_node_paths, "tree string, place long, path array<string>")


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _shape(total: int, block: int) -> tuple[int, int]:
    """Leaves and height of a subtree, by the size of its tree and its number there."""
    height = 0
    while height < HEIGHT and FANOUT**height < total:
        height += 1
    return min(LEAVES, total - block * LEAVES), height


def _grown(leaves: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("place")
    tree, block, total = (leaves.column(c)[0].as_py() for c in ("tree", "block", "total"))
    count, height = _shape(total, block)
    nodes = np.zeros((size(height + 1), 32), np.uint8)
    layer = "".join(leaves.column("node").to_pylist())
    for depth in range(height, -1, -1):
        nodes[address(depth, np.arange(count), height + 1)] = np.frombuffer(bytes.fromhex(layer), np.uint8).reshape(-1, 32)
        if depth:
            layer = "".join(_digest(layer[i:i + FANOUT * _HEX]) for i in range(0, len(layer), FANOUT * _HEX))
            count = -(-count // FANOUT)
    return pa.table({"tree": pa.array([tree], pa.string()), "block": [block], "total": [total],
                     "nodes": [nodes.tobytes()], "node": [layer]})


def _layers(nodes: bytes, count: int, height: int) -> list[str]:
    """The digests of each layer below a subtree's root as one text, the lowest first."""
    stored, layers = np.frombuffer(nodes, np.uint8).reshape(-1, 32), []
    for depth in range(height, 0, -1):
        layers.append(stored[address(depth, np.arange(count), height + 1)].tobytes().hex())
        count = -(-count // FANOUT)
    return layers


def _siblings(layers: list[str], place: int) -> list[str]:
    """What stands left and right of a node in its run, and of its ancestors, layer by layer."""
    path = []
    for layer in layers:
        run, own = place // FANOUT * FANOUT * _HEX, place * _HEX
        path += [layer[run:own], layer[own + _HEX:run + FANOUT * _HEX]]
        place //= FANOUT
    return path


def _node_paths(blocks: pa.Table) -> pa.Table:
    (row,) = blocks.to_pylist()
    count, height = _shape(row["total"], row["block"])
    layers = _layers(row["nodes"], count, height)
    return pa.table({"tree": pa.array([row["tree"]] * count, pa.string()), "place": np.arange(count) + row["block"] * LEAVES,
                     "path": pa.array([_siblings(layers, i) + row["path"] for i in range(count)], pa.list_(pa.string()))})


def _checked(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    (row,) = blocks.to_pylist()
    layers = _layers(row["nodes"], *_shape(row["total"], row["block"]))
    proofs, roots = [], []
    for place, node in zip(leaves.column("place").to_pylist(), leaves.column("found").to_pylist(), strict=True):
        path = _siblings(layers, place - row["block"] * LEAVES) + row["path"]
        proofs.append(_digest("".join(path)))
        if node is not None:
            for left, right in zip(path[::2], path[1::2], strict=True):
                node = _digest(left + node + right)
        roots.append(node)
    text = lambda values: pa.array(values, pa.string())
    return pa.table({"doc_id": leaves.column("doc_id"), "leaf": leaves.column("node"),
                     "subroot": text([row["subroot"]] * len(proofs)), "proof_sha256": text(proofs), "folded_root": text(roots)})
