"""Helpers the corpus operators share: written intermediate tables, running totals within groups, bounded joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import run_folder

BROADCAST_ROWS = 200_000


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later reads neither repeat the work nor depend on an executor that may be gone.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it has at most ``max_rows`` rows.

    A larger one is left to the planner, which joins it by shuffle and splits skewed partitions.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def running_total(df: DataFrame, group: str, order: list[str], amount: str, name: str = "before",
                  rows_per_part: int = 5000) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same group that come earlier.

    ``df`` must be a written table; ``order`` must name a row uniquely within its group. Each group is dealt
    by a hash of ``order`` into parts of about ``rows_per_part`` rows. Windows run within the parts, and the
    parts' totals give their starts, so a group with a third of all rows is spread over many tasks. The rows
    of a group are thus in a fixed order that looks random.
    """
    parts = max(1, -(-df.count() // rows_per_part))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    earlier_rows = (Window.partitionBy(group, "_part").orderBy(F.xxhash64(F.lit(7), *order), *order)
                    .rowsBetween(Window.unboundedPreceding, -1))
    earlier_parts = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    inner = dealt.withColumn("_inner", F.coalesce(F.sum(amount).over(earlier_rows), F.lit(0)))
    if parts == 1:
        return inner.withColumn(name, F.col("_inner").cast("long")).drop("_part", "_inner")
    starts = (dealt.groupBy(group, "_part").agg(F.sum(amount).alias("_size"))
              .withColumn("_start", F.coalesce(F.sum("_size").over(earlier_parts), F.lit(0)))
              .select(F.col(group).alias("_group"), F.col("_part").alias("_of"), "_start"))
    return (inner.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(name, (F.col("_inner") + F.col("_start")).cast("long"))
            .drop("_part", "_inner", "_group", "_of", "_start"))
