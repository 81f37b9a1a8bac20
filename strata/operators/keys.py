"""Surrogate keys: distinct bigints >= 1 that survive reruns and are never reused.

New rows are written once with their partition and their place in it. The partitions' row counts then give each one
the numbers it may use, so no task sees more than its own rows. What has been issued before is
a single number, the high-water mark, which callers keep with the table that holds the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import run_folder

INTEGRAL_TYPES = {"tinyint", "smallint", "int", "integer", "bigint", "long", "short", "byte"}


def surrogate_column(primary_keys: list[str], key_types: list[str], suffix: str = "_sk") -> str | None:
    """Name of the bronze surrogate column a table needs, or None: a table whose key is one column of a
    non-integer type gets ``<key><suffix>``; integer and composite keys are used as they are."""
    if len(primary_keys) == 1 and key_types[0].lower() not in INTEGRAL_TYPES:
        return f"{primary_keys[0]}{suffix}"
    return None


def issue_numbers(rows: DataFrame, issued: int, sk: str = "sk") -> tuple[DataFrame, int]:
    """Give each row a number above ``issued`` in the column ``sk``; returns the rows and the new high-water mark.

    Rows that have a number there already keep it. All rows are written to a new folder once, so their numbers stay
    the same however often the result is read.
    """
    path = run_folder(rows.sparkSession, "numbered")
    rows.withColumn("__at", F.monotonically_increasing_id()).write.parquet(path, compression="zstd")  # partition << 33 | place
    written = rows.sparkSession.read.parquet(path)
    partition = F.shiftright("__at", 33)
    earlier = Window.orderBy("__partition").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    counts = written.groupBy(partition.alias("__partition")).agg(F.count(F.lit(1)).alias("__n"), F.min("__at").alias("__first"))
    starts = counts.select("__partition", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")
                                           + F.lit(issued + 1)).alias("__shift"))
    number = (F.col("__at") + F.col("__shift")).cast("bigint")
    numbered = written.join(F.broadcast(starts), partition == F.col("__partition")).withColumn(
        sk, F.coalesce(F.col(sk), number) if sk in rows.columns else number)
    return numbered.select(*rows.columns, *([] if sk in rows.columns else [sk])), issued + written.count()


def assign_surrogate_keys(keys_df: DataFrame, keys: Sequence[str], previous: DataFrame | None = None,
                          issued: int | None = None, sk: str = "sk") -> tuple[DataFrame, int]:
    """Map each distinct key of ``keys_df`` to a surrogate.

    Keys found in ``previous`` (columns ``keys`` + ``sk``) keep their number; new keys get numbers above ``issued`` (the
    highest ever issued, which also covers keys deleted since) or, when that is not given, above the highest number in
    ``previous``. Returns the mapping and the new high-water mark.
    """
    wanted = keys_df.select(*keys).dropDuplicates()
    if previous is None:
        return issue_numbers(wanted, issued or 0, sk)
    if issued is None:
        issued = previous.agg(F.coalesce(F.max(sk), F.lit(0))).first()[0]
    cond = [wanted[k].eqNullSafe(previous[k]) for k in keys]
    kept = wanted.alias("w").join(previous.alias("p"), cond, "inner").select(
        *[F.col(f"w.{k}").alias(k) for k in keys], F.col(f"p.{sk}").alias(sk))
    fresh, issued = issue_numbers(wanted.alias("w").join(previous.alias("p"), cond, "left_anti"), issued, sk)
    return kept.unionByName(fresh), issued
