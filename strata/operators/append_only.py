"""Tables that a source only appends to: every row stays as history, and the newest row of each key is its state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.flags import SOFT_DELETE, soft_deleted
from strata.operators.changes import latest_per_key
from strata.operators.merge import Insert, Update, merge
from strata.operators.replicate import BRONZE_STAMP

ROW_HASH = "_row_hash"
VERSIONS = "versions"


def row_hash(rows: DataFrame) -> DataFrame:
    """Add a hash of all columns, in which a NULL differs from every value and from a NULL elsewhere."""
    return rows.withColumn(ROW_HASH, F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns]))


def new_appended(history: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The hashed rows that the history lacks, each once: a connector may deliver a row again, also much later."""
    new = rows.dropDuplicates([*keys, ROW_HASH])
    return new if history is None else new.join(history.select(*keys, ROW_HASH), [*keys, ROW_HASH], "left_anti")


def appended_replica(newest: DataFrame, flag: str = SOFT_DELETE) -> DataFrame:
    """The live rows of a table of newest rows, stamped with the run's clock; such a source shows no hard deletes."""
    return newest.where(~soft_deleted(flag)).drop(flag, ROW_HASH).withColumn(BRONZE_STAMP, F.current_timestamp())


def fold_appended(current: DataFrame | None, rows: DataFrame, keys: Sequence[str], newest_by: str) -> DataFrame:
    """Fold rows new to the history into a table of each key's newest row and its number of rows (``versions``)."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(VERSIONS))
    latest = latest_per_key(rows, keys, [F.col(newest_by).desc_nulls_last(), F.col(ROW_HASH)]).join(counts, list(keys))
    if current is None:
        return latest
    # among rows of one moment the smallest hash wins, so that the order of arrival does not matter
    newer = (f"(s.{newest_by} > t.{newest_by} OR (t.{newest_by} IS NULL AND s.{newest_by} IS NOT NULL)"
             f" OR (s.{newest_by} <=> t.{newest_by} AND s.{ROW_HASH} < t.{ROW_HASH}))")
    kept = {c: F.expr(f"CASE WHEN {newer} THEN s.`{c}` ELSE t.`{c}` END") for c in latest.columns if c not in (*keys, VERSIONS)}
    return merge(current, latest, keys, matched=[Update(set={**kept, VERSIONS: F.expr(f"t.{VERSIONS} + s.{VERSIONS}")})],
                 not_matched=[Insert()])
