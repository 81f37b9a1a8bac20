"""Interleaving of sources in fixed proportions by proportionally fair scheduling.

Each source is cut into blocks of equal size. Block k (from 0) of a source with weight w out of W may not come
before slot floor(k W / w) and must have come by slot ceil((k + 1) W / w). Serving the earliest deadline among
released blocks keeps every source within one block of its exact share after every slot.

The slots are worked out in stretches that do not depend on each other. How many blocks each source has had by the start
of a stretch follows from the weights alone: its share of the slots so far, rounded up for the blocks that are furthest
ahead in their time and down for the others, at a slot where this leaves every block a place within its time.

Sources with less than a hundredth of all weight are pooled. A pool has the weight of its sources together and takes
turns like a source; the same rule then says whose block each of its turns serves. Large tables get several pools.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import running_total, settle, small_side

BLOCK_CHARS = 100_000
STRETCH = 10_000  # slots that are worked out together
POOLED = 100  # sources with less than one part in so many of the weight are pooled
POOLS = 2_000  # most pools
POOL_BLOCKS = 200_000  # a pool has about as many blocks, unless that takes too many pools


def fair_turns(weights: list[int], blocks: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Schedule so many blocks of each source: (slot, source, block, release, deadline), by slot.

    Slots in which no block is released stay empty. A source has at least one block.
    """
    total = sum(weights)
    waiting = [(0, -(-total // w), i, 0) for i, w in enumerate(weights)]  # release, deadline, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int, int]] = []
    now = 0
    while waiting or ready:
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            release, deadline, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, i, k, release))
        deadline, i, k, release = heapq.heappop(ready)
        yield now, i, k, release, deadline
        now += 1
        if k + 1 < blocks[i]:
            heapq.heappush(waiting, ((k + 1) * total // weights[i], -(-(k + 2) * total // weights[i]), i, k + 1))


@lru_cache(maxsize=4)
def _cut(number: int, weights: tuple[int, ...]) -> tuple[int, list[int]]:
    """The first slot of a stretch, and how many blocks each source has had by then."""
    total, w = sum(weights), np.array(weights)
    ahead = np.arange(1, STRETCH // 4)[:, None]
    found = None
    for slot in range(number * STRETCH, (number + 1) * STRETCH):
        done, rest = (np.array(x) for x in zip(*(divmod(slot * x, total) for x in weights), strict=True))
        begun = np.zeros(len(w), np.int64)  # 1 for a source that has had the block whose time it is
        few = w[-1] * STRETCH <= total
        if few:
            begun[-1] = 2 * rest[-1] >= total
        order = np.argsort((total / 2 - rest) / w + np.where(rest, 0, np.inf), kind="stable")
        order = order[order < len(w) - few]
        begun[order[:slot - int(done.sum()) - int(begun.sum())]] = 1
        found = found or (slot, (done + begun).tolist())
        due = np.maximum((rest + ahead * w) // total - begun, 0).sum(axis=1)
        had = np.maximum(begun + (ahead * w - rest) // total, 0).sum(axis=1)
        if (due <= ahead[:, 0]).all() and (had <= ahead[:, 0]).all():
            return slot, (done + begun).tolist()
    return found


def stretch_turns(number: int, weights: list[int], blocks: list[int]) -> Iterator[tuple[int, int, int]]:
    """The turns in one stretch of about STRETCH slots, as (slot, source, block); ended sources leave theirs empty.

    ``weights`` must be in descending order, and all but the last above the total / STRETCH.
    """
    total = sum(weights)
    (first, before), (last, after) = (_cut(n, tuple(weights)) for n in (number, number + 1))
    waiting = [(max(first, k * total // w), min(last, -(-(k + 1) * total // w)), i, k)
               for i, w in enumerate(weights) for k in range(before[i], min(after[i], blocks[i]))]
    waiting.sort(reverse=True)
    ready: list[tuple[int, int, int]] = []
    now = first
    while waiting or ready:
        if not ready:
            now = max(now, waiting[-1][0])
        while waiting and waiting[-1][0] <= now:
            heapq.heappush(ready, waiting.pop()[1:])
        _, i, k = heapq.heappop(ready)
        yield now, i, k
        now += 1


def tempered_weights(documents: DataFrame, power: float = 0.5) -> DataFrame:
    """A whole weight for every source, null included, in proportion to its size to the given power: (source, weight).

    A power of 1 keeps the natural mix and 0 makes all sources equal.
    """
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)
    return documents.groupBy("source").agg(F.ceil(1000 * F.pow(size, F.lit(power))).alias("weight"))


def mix_sources(documents: DataFrame, weights: DataFrame | dict[str, int], other: int = 1,
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Place every document in the mixed order: (doc_id, source, block, release, deadline, slot, start).

    Reading by ``slot``, then ``start``, takes blocks of about ``block_chars`` characters from the sources in
    proportion to ``weights`` (positive whole numbers, as a dict or a table (source, weight)). Each source without a
    weight, null included, has the weight ``other``. ``start`` counts the characters before a document in its source;
    a document belongs to the block in which it starts. Nothing is dropped or repeated: where a source has ended its
    slots stay empty, and the others go on in proportion to each other. A null text has length 0.
    """
    spark = documents.sparkSession
    if isinstance(weights, dict):
        weights = spark.createDataFrame(list(weights.items()), "source string, weight long")
    sized = settle(documents.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size")),
                   "source-sizes")
    given = weights.select(F.col("source").alias("_given"), "weight")
    sources = settle(
        sized.groupBy("source").agg((F.floor(F.sum("size") / block_chars) + 1).alias("blocks"))
        .join(given, F.col("source").eqNullSafe(F.col("_given")), "full")
        .select(F.coalesce("source", "_given").alias("source"), F.coalesce("weight", F.lit(other)).cast("long").alias("weight"),
                F.coalesce("blocks", F.lit(1)).alias("blocks")), "sources")
    whole = max(1, sources.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0])
    small = F.col("weight") * POOLED < whole
    own = sources.where(~small).orderBy(F.desc("weight"), "source").collect()  # at most POOLED sources
    blocks, weight = sources.where(small).agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("blocks", "weight")]).first()
    pools = max(1, min(-(-blocks // POOL_BLOCKS), POOLS * weight // whole))
    members = sources.where(small).withColumn("pool", F.pmod(F.xxhash64(F.lit("pool"), "source"), F.lit(pools)))
    pooled = members.groupBy("pool").agg(F.sum("weight").alias("weight")).orderBy(F.desc("weight"), "pool").collect()
    # a class is a source of its own, a pool, or all the pools too small to have a turn in every stretch
    large = [r for r in pooled if r.weight * STRETCH > whole]
    shares = [r.weight for r in [*own, *large]]
    if len(large) < len(pooled):
        shares.append(whole - sum(shares))
    rank = {i: new for new, i in enumerate(sorted(range(len(shares)), key=lambda i: -shares[i]))}

    placed = (running_total(sized, "source", ["doc_id"], "size", "start")
              .withColumn("block", F.floor(F.col("start") / block_chars))
              .join(_table(spark, ((r.source, rank[i], shares[i]) for i, r in enumerate(own)), "_name string, _class int, _share long"),
                    F.col("source").eqNullSafe(F.col("_name")), "left")
              .withColumns({"_turn": F.col("block"), "_from": F.col("block"), "_to": F.col("block") + 1}))
    lengths = {rank[i]: r.blocks for i, r in enumerate(own)}
    if pooled:
        of = [min(len(own) + i, len(shares) - 1) for i in range(len(pooled))]
        classes = _table(spark, ((r.pool, rank[i], shares[i]) for i, r in zip(of, pooled)), "pool long, class int, share long")
        joined = members.join(classes, "pool")
        turns = settle(joined.select("class", "share", "source", "weight", "blocks")
                       .groupBy("class").applyInArrow(_pool_turns, "_member string, _block long, class int, share long, "
                                                      "turn long, from long, to long"), "pool-turns")
        lengths |= {r["class"]: r.turns for r in turns.groupBy("class").agg((F.max("turn") + 1).alias("turns")).collect()}
        placed = placed.join(small_side(turns.withColumnsRenamed({c: f"pool_{c}" for c in turns.columns[2:]})),
                             F.col("source").eqNullSafe(F.col("_member")) & (F.col("block") == F.col("_block")), "left")
        placed = placed.withColumns({f"_{c}": F.coalesce(f"pool_{c}", f"_{c}") for c in turns.columns[2:]})
    weights = sorted(shares, reverse=True)
    lengths = [lengths[i] for i in range(len(weights))]
    stretches = max((-(-n * whole // w) // STRETCH + 1 for n, w in zip(lengths, weights, strict=True)), default=0)
    slots = settle(spark.range(stretches).mapInArrow(lambda batches: _stretches(batches, weights, lengths),
                                                     "class int, nth long, place long"), "slots")
    exact = lambda column: F.expr(f"cast({column} as decimal(19)) * {whole}BD")  # may exceed 64 bits
    return (placed.join(small_side(slots), (F.col("_class") == F.col("class")) & (F.col("_turn") == F.col("nth")))
            .withColumns({"_begin": exact("_from"), "_end": exact("_to")})
            .select("doc_id", "source", "block", F.expr("_begin div _share").alias("release"),
                    F.expr("(_end + _share - 1) div _share").alias("deadline"), F.col("place").alias("slot"), "start"))


def _stretches(batches: Iterator[pa.RecordBatch], weights: list[int], blocks: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number in batch.column("id").to_pylist():
            turns = list(stretch_turns(number, weights, blocks))
            slot, source, block = zip(*turns, strict=True) if turns else ((), (), ())
            yield pa.record_batch([pa.array(source, pa.int32()), pa.array(block, pa.int64()), pa.array(slot, pa.int64())],
                                  ["class", "nth", "place"])


def _table(spark: SparkSession, rows: Iterator[tuple], schema: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(list(rows), schema))


def _pool_turns(members: pa.Table) -> pa.Table:
    """Which turn of its pool each block of the members has, and the turns between which it must come."""
    members = members.sort_by("source")
    names, weights, blocks = (members.column(c).to_pylist() for c in ("source", "weight", "blocks"))
    turn, member, block, first, last = zip(*fair_turns(weights, blocks), strict=True)
    same = lambda c: pa.array([members.column(c)[0].as_py()] * len(turn), members.schema.field(c).type)
    return pa.table({"_member": pa.array([names[i] for i in member], pa.string()), "_block": pa.array(block, pa.int64()),
                     "class": same("class"), "share": same("share"), "turn": pa.array(turn, pa.int64()),
                     "from": pa.array(first, pa.int64()), "to": pa.array(last, pa.int64())})
