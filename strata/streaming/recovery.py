"""Recovery of a replicated table after its source was reloaded wholesale, and sources that have no change feed.

A reload invalidates the stream's progress. The repair never deletes anything: the replica is resynced from
the new snapshot (orphans of each tenant in the snapshot purged, the snapshot replayed once as inserts) into
a fresh output location, and replication continues there from a fresh checkpoint with the changes since the reload.
Errors that are not a reload are raised again unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.flags import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, OPERATION, SOFT_DELETE, soft_deleted
from strata.operators.changes import diff
from strata.operators.history import END_AT
from strata.operators.replicate import BRONZE_STAMP, apply_changes, resync
from strata.sources.feeds import read_feed_stream, snapshot_as_feed
from strata.streaming.history import HistoryTable
from strata.streaming.sink import BASE_VERSION, TenantVersionedTable, VersionedTable, materialize
from strata.streaming.streams import Table, replicate_stream, run_available

RELOAD_MARKERS = ("FileNotFoundException", "does not exist", "PATH_NOT_FOUND")


def looks_like_reload(error: BaseException) -> bool:
    """Default test for a reload: the stream lost files it had been tracking."""
    text = f"{type(error).__name__}: {error}"
    return any(m in text for m in RELOAD_MARKERS)


def resync_into(spark: SparkSession, current: Table, snapshot: DataFrame, keys: Sequence[str],
                tenant_column: str, fresh_root: str, flag: str | None = SOFT_DELETE, stamp: Column | None = None) -> Table:
    """Write the resynced replica as the base of a fresh table root and return that table, kept like ``current``.

    The base comes before micro-batch 0, so a stream with a fresh checkpoint merges its first batch into it. A base that
    is there already is left alone: the snapshot is replayed once, however often the job is restarted.
    """
    replica = current.read()
    if replica is None:
        raise ValueError(f"no complete version under {current.root} to resync")
    by_tenant = isinstance(current, TenantVersionedTable)
    fresh = TenantVersionedTable(spark, fresh_root, tenant_column) if by_tenant else VersionedTable(spark, fresh_root)
    if not fresh.has(BASE_VERSION):
        repaired = resync(replica, snapshot, keys, tenant_column, flag, F.current_timestamp() if stamp is None else stamp)
        tenants = ()
        if by_tenant:
            found = (r[0] for r in snapshot.select(tenant_column).distinct().collect())
            tenants = (sorted({*current.latest_per_tenant(), *found}),)
        fresh.write(repaired, BASE_VERSION, *tenants)
    return fresh


def replicate_through_reload(spark: SparkSession, feed_path: str, schema: T.StructType, keys: Sequence[str],
                             snapshot: DataFrame, reloaded_at: datetime, root: str, tenant_column: str,
                             flag: str | None = SOFT_DELETE, max_files_per_trigger: int | None = None,
                             stamp: Column | None = None) -> Table:
    """Replicate a feed across a reload of its source at ``reloaded_at``, of which ``snapshot`` is the content.

    Changes committed before the reload build the replica that the snapshot repairs; none of them is applied again.
    Changes since then land on the repaired rows, from a checkpoint of their own. Running it again goes on from there.
    """
    committed, reload = F.col(COMMIT_TIMESTAMP), F.lit(reloaded_at)

    def run(name: str, where) -> Table:
        return replicate_stream(spark, feed_path, schema, keys, f"{root}/{name}", f"{root}/{name}-progress", flag,
                                max_files_per_trigger=max_files_per_trigger, tenant_column=tenant_column, where=where, stamp=stamp)

    repaired = TenantVersionedTable(spark, f"{root}/after-reload", tenant_column)
    if not repaired.has(BASE_VERSION):
        resync_into(spark, run("before-reload", committed < reload), snapshot, keys, tenant_column, repaired.root, flag, stamp)
    return run("after-reload", committed >= reload)


def history_through_reload(spark: SparkSession, feed_path: str, schema: T.StructType, keys: Sequence[str],
                           columns: Sequence[str], deletes: Column, snapshot: DataFrame, reloaded_at: datetime, root: str,
                           tenant_column: str, flag: str | None = SOFT_DELETE,
                           on_snapshot_applied: Callable[[], None] | None = None) -> HistoryTable:
    """Keep a type-2 history across a reload of its source at ``reloaded_at``, of which ``snapshot`` is the content.

    The open versions are compared with the snapshot once, and what differs in ``columns`` is applied as one more commit
    at the moment of the reload. Equal rows stay open, and tenants that the snapshot lacks are left alone. Changes since
    the reload follow from a checkpoint of their own; none from before it is taken up any more. As the source may count
    its versions anew, the later ones are placed after all earlier ones. Running it again goes on from where it stopped.
    """
    history, reload = HistoryTable(spark, f"{root}/history", keys, deletes), F.lit(reloaded_at)
    marks = VersionedTable(spark, f"{root}/reload")  # version 0: where the snapshot goes; version 1: it has been applied
    if marks.latest_version() is None:
        run_available(read_feed_stream(spark, feed_path, schema, keys).where(F.col(COMMIT_TIMESTAMP) < reload), history.apply,
                      f"{root}/before-reload-progress")
        marks.write(spark.createDataFrame([(history.next_number(), history.last_version() + 1)], "number long, version long"), 0)
    number, version = marks.read().first()
    if not marks.has(1):
        live = snapshot if flag is None else snapshot.where(~soft_deleted(flag))
        before = history.read(before=number)
        known = spark.createDataFrame([], schema) if before is None else before.where(F.col(END_AT).isNull()).join(
            snapshot.select(tenant_column).distinct(), tenant_column, "left_semi")
        found = diff(known, live.dropDuplicates(list(keys)), keys, columns).withColumns(
            {COMMIT_TIMESTAMP: reload, COMMIT_VERSION: F.lit(version)})
        found = found.select(*[(F.col(f.name) if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                               for f in schema.fields])
        history.apply(materialize(found, f"{root}/reload-changes"), number)
        if on_snapshot_applied is not None:
            on_snapshot_applied()
        marks.write(marks.read(), 1)
    later = read_feed_stream(spark, feed_path, schema, keys).where(F.col(COMMIT_TIMESTAMP) >= reload).withColumn(
        COMMIT_VERSION, F.col(COMMIT_VERSION) + F.lit(version + 1))
    run_available(later, lambda batch, i: history.apply(batch, number + 1 + i), f"{root}/after-reload-progress")
    return history


def adopt_snapshot(table: VersionedTable, snapshot: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   flag: str | None = SOFT_DELETE) -> DataFrame:
    """Replicate a source without a change feed from its snapshots, and return the replica.

    The first snapshot is loaded as inserts. Each later one is compared with the replica, and only the rows that differ
    in ``columns`` change; a snapshot that brings nothing new writes nothing.
    """
    current, stamp = table.read(), F.current_timestamp()
    if current is None:
        return table.write(apply_changes(None, snapshot_as_feed(snapshot), keys, flag, stamp=stamp), 0)
    live = snapshot if flag is None else snapshot.where(~soft_deleted(flag))
    changes = diff(current.drop(OPERATION, BRONZE_STAMP), live, keys, columns)
    if changes.isEmpty():
        return current
    feed = snapshot_as_feed(changes.withColumnRenamed(CHANGE_TYPE, "__kind")).withColumn(CHANGE_TYPE, F.col("__kind")).drop("__kind")
    return table.write(apply_changes(current, feed, keys, None, stamp=stamp), table.next_version())


def run_with_resync(run: Callable[[str, str], VersionedTable], target_root: str, checkpoint: str,
                    on_reload: Callable[[], tuple[str, str]],
                    is_reload: Callable[[BaseException], bool] = looks_like_reload) -> VersionedTable:
    """Run ``run(target_root, checkpoint)``; on a reload call ``on_reload`` for a fresh (target_root,
    checkpoint) pair and run once more there. Any other error is raised again."""
    try:
        return run(target_root, checkpoint)
    except Exception as error:
        if not is_reload(error):
            raise
        fresh_target, fresh_checkpoint = on_reload()
        return run(fresh_target, fresh_checkpoint)
