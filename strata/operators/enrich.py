"""Silver staging: pending change rows wait in a keyed stage until a join can enrich them.

A stage row joins its partner (for a line, its invoice); ``flag`` tells whether the partner was found. The
joinable rows are merged into the target and then drained from the stage; rows whose partner has not
arrived stay pending for the next run. Target and stage both derive from one join result, and the target is
written first: a crash between the two repeats work on the next run and loses none.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.flags import (
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    CONNECTOR_COLUMNS,
    DELETE,
    OPERATION,
    SOFT_DELETE,
)
from strata.operators.changes import earliest_preimage, latest_change, silver_operation, vanished_values
from strata.operators.merge import Delete, Insert, Update, check_merge_type, merge

FLAG = "flag"


def stage_changes(feed: DataFrame, keys: Sequence[str], flag: str | None = SOFT_DELETE,
                  keep_version: bool = False, settle_ties: bool = False) -> DataFrame:
    """Stage rows from a feed batch: per key the latest change, with ``_operation`` 'delete' when it deletes
    and its change type otherwise. Connector and feed columns are dropped (the version is kept on request)."""
    latest = silver_operation(latest_change(feed, keys, settle_ties=settle_ties), flag)
    drop = {*CONNECTOR_COLUMNS, "_change_type", COMMIT_TIMESTAMP}
    if not keep_version:
        drop.add(COMMIT_VERSION)
    return latest.drop(*[c for c in drop if c in latest.columns])


def stage_preimages(feed: DataFrame, keys: Sequence[str], watched: Sequence[str] | None = None) -> DataFrame:
    """Stage rows of the state each key had before its first update in a batch (the version is that update's).

    With ``watched`` columns only pre-images count whose values of these are in no post-image of the batch.
    """
    before = feed
    if watched:
        gone = vanished_values(feed, watched).select(*[F.col(c).alias(f"__gone_{c}") for c in watched])
        before = feed.join(gone, [F.col(c).eqNullSafe(F.col(f"__gone_{c}")) for c in watched], "left_semi")
    first = earliest_preimage(before, keys)
    return first.drop(*[c for c in (*CONNECTOR_COLUMNS, "_change_type", COMMIT_TIMESTAMP) if c in first.columns])


def upsert_stage(stage: DataFrame | None, batch_rows: DataFrame, keys: Sequence[str],
                 merge_type: str = "update_insert", order_by: str | None = None) -> DataFrame:
    """Fold a batch of stage rows into the stage by update or insert only, so a delete stays as a stage row.

    Only the ``update_insert`` merge type fits a stage; an empty batch leaves the stage as it is. With ``order_by`` a
    stage row is only replaced by one that is not lower there.
    """
    check_merge_type(merge_type)
    if merge_type != "update_insert":
        raise ValueError("a stage is filled by update_insert merges only")
    if stage is None:
        return batch_rows
    if batch_rows.isEmpty():
        return stage
    newer = f"s.{order_by} >= t.{order_by}" if order_by else None
    return merge(stage, batch_rows, keys, matched=[Update(newer)], not_matched=[Insert()])


def flag_partners(stage: DataFrame, partner: DataFrame, on: Sequence[str],
                  partner_columns: Mapping[str, str] | None = None, known: DataFrame | None = None,
                  inner: bool = False) -> DataFrame:
    """Join stage rows to their partner on ``on`` (partner unique on ``on``).

    ``flag`` is true when the partner is found. With ``known`` (keys ever seen on the partner side) it is
    false for a known but absent partner and NULL for one never seen; without it, false when absent. With
    ``inner`` only rows with a partner are returned. ``partner_columns`` maps output names to partner columns.
    """
    cols = dict(partner_columns or {})
    p = partner.select(*on, *[F.col(src).alias(f"__p_{out}") for out, src in cols.items()],
                       F.lit(True).alias("__found"))
    joined = stage.join(p, list(on), "inner" if inner else "left")
    if known is not None:
        k = known.select(*on).dropDuplicates().withColumn("__known", F.lit(True))
        joined = joined.join(k, list(on), "left")
        flag = F.when(F.col("__found"), F.lit(True)).when(F.col("__known"), F.lit(False))
        joined = joined.withColumn(FLAG, flag).drop("__known")
    else:
        joined = joined.withColumn(FLAG, F.coalesce(F.col("__found"), F.lit(False)))
    joined = joined.drop("__found")
    for out in cols:
        joined = joined.withColumnRenamed(f"__p_{out}", out)
    return joined


def consumed(flagged: DataFrame, operation: str = OPERATION) -> DataFrame:
    """Stage rows a drain removes: found partners, and deletes whose partner is known to be gone.
    A NULL flag never drains."""
    return flagged.where(F.col(FLAG) | (~F.col(FLAG) & (F.col(operation) == F.lit(DELETE))))


def consumed_complement(flagged: DataFrame, operation: str = OPERATION) -> DataFrame:
    """Stage rows a drain leaves: partner not found (or never seen), except known-gone deletes."""
    removed = F.col(FLAG) | (~F.col(FLAG) & (F.col(operation) == F.lit(DELETE)))
    return flagged.where(~F.coalesce(removed, F.lit(False)))


def drain(stage: DataFrame, flagged: DataFrame, keys: Sequence[str], operation: str = OPERATION) -> DataFrame:
    """The stage after removing the consumed rows (matched on the stage key)."""
    done = consumed(flagged, operation).select(*keys, operation).distinct()
    return stage.join(done.select(*keys), list(keys), "left_anti")


def drain_returned(stage: DataFrame, returned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stage after removing every row a join returned, deletes included."""
    return stage.join(returned.select(*keys), list(keys), "left_anti")


def land(target: DataFrame, flagged: DataFrame, keys: Sequence[str], columns: Sequence[str],
         operation: str = OPERATION) -> DataFrame:
    """Merge enriched stage rows into the target: a 'delete' removes the key; a row whose partner was found
    updates or inserts ``columns``."""
    src = flagged.select(*columns, F.col(operation).alias("__op"), F.col(FLAG).alias("__flag"))
    is_delete = F.col("s.__op") == F.lit(DELETE)
    found = F.coalesce(F.col("s.__flag"), F.lit(False))
    return merge(target, src, keys, matched=[Delete(is_delete), Update(found)],
                 not_matched=[Insert(found & ~is_delete)], evolve_schema=False)


def cascade(stage: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Remove from a dependent stage every row whose parent key appears in the batch, deleting or not, so
    dependent rows never wait on replaced parents."""
    return stage.join(batch.select(*on), list(on), "left_anti")
