"""Connected components of a link table, computed as Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import settle


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """Label each linked node with the smallest node reachable from it: (node, component).

    ``links`` holds pairs of longs (a, b) in any order; repeats, self-links and pairs with a null are
    harmless. The smallest node of each component has no row. Two alternating steps replace links by links
    to smaller nodes until every node points at its component's smallest: the larger end of a link moves to
    the smallest neighbour of the smaller end, then all smaller neighbours of a node move to the least of
    them. The links stay spread over the cluster and never outgrow the input.
    """
    a, b = links.columns
    edges = settle(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), job)
    state = _state(edges)
    while state[0]:
        ends = edges.union(edges.select("lo", "hi")).toDF("end", "other")
        least = (ends.groupBy("end").agg(F.min("other").alias("least")).where("least < end"))
        moved = (edges.join(least, edges.lo == least.end, "left")
                 .select("hi", F.coalesce("least", "lo").alias("lo")).distinct())
        lowest = moved.groupBy(F.col("hi").alias("top")).agg(F.min("lo").alias("lowest"))
        joined = moved.join(lowest, moved.hi == lowest.top)
        edges = settle(joined.select("hi", F.col("lowest").alias("lo"))
                       .union(joined.where("lo != lowest").select("lo", "lowest")).distinct(), job)
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """A summary that changes when the links do."""
    return tuple(edges.select(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


class Forest:
    """Union-find over the rows of one batch; keeps the pairs that joined two trees."""

    def __init__(self, size: int):
        self.parent = np.arange(size)
        self.pairs: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join the trees of each pair of rows; pairs already in one tree cost no Python step."""
        self.flatten()
        apart = self.parent[left] != self.parent[right]
        for x, y in zip(left[apart].tolist(), right[apart].tolist(), strict=True):
            p, q = self.root(x), self.root(y)
            if p != q:
                self.parent[max(p, q)] = min(p, q)
                self.pairs.append((x, y))

    def flatten(self) -> np.ndarray:
        """Point every row at its root."""
        while True:
            up = self.parent[self.parent]
            if np.array_equal(up, self.parent):
                return self.parent
            self.parent = up
