"""Structured Streaming jobs. Every query catches up on what is available and stops
(``trigger(availableNow=True)``), resuming from its checkpoint on the next run, one checkpoint per source
table or tenant stream.

The per-key window operators cannot run on a stream directly, so each micro-batch is handed to
``foreachBatch``, which runs the batch operators and writes the next version of the target (see
``VersionedTable``). A batch retried after a crash finds its version complete and leaves it, or writes it again from
the same input and the same previous version, so the result neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.flags import COMMIT_VERSION, FEED_CONTROL_COLUMNS, SOFT_DELETE
from strata.operators.append_only import fold_appended, new_appended, row_hash
from strata.operators.enrich import stage_changes, stage_preimages, upsert_stage
from strata.operators.replicate import apply_changes, apply_guarded, apply_numbered, tag_source
from strata.sources.feeds import drop_preimages, read_feed_stream, stream_path
from strata.streaming.history import HistoryTable
from strata.streaming.sink import HighWaterMark, TenantVersionedTable, VersionedTable

BatchHook = Callable[[int], None]
Table = VersionedTable | TenantVersionedTable
# From the target's state before a batch (None at first), the batch and its number to the state after it.
Merge = Callable[[DataFrame | None, DataFrame, int], DataFrame]


def run_available(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  query_name: str | None = None) -> None:
    """Hand all available micro-batches to ``fn`` and stop."""
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode("update")
    if query_name:
        writer = writer.queryName(query_name)
    writer.trigger(availableNow=True).start().awaitTermination()


def open_table(spark: SparkSession, root: str, tenant_column: str | None = None) -> Table:
    return TenantVersionedTable(spark, root, tenant_column) if tenant_column else VersionedTable(spark, root)


def merge_batch(table: Table, batch: DataFrame, batch_id: int, merge: Merge) -> bool:
    """Merge one micro-batch into the version below ``batch_id`` and write it as version ``batch_id``.

    A table kept by tenant has only the tenants of the batch read and written; finding them scans one column. An empty
    batch writes nothing, nor does one whose version is complete.
    """
    if table.has(batch_id):
        return False
    if isinstance(table, TenantVersionedTable):
        touched = sorted(r[0] for r in batch.select(table.tenant_column).distinct().collect())
        if not touched:
            return False
        table.write(merge(table.read(before=batch_id, tenants=touched), batch, batch_id), batch_id, touched)
    else:
        if batch.isEmpty():
            return False
        table.write(merge(table.read(before=batch_id), batch, batch_id), batch_id)
    return True


def replicate_stream(spark: SparkSession, feed_path: str, schema: T.StructType, keys: Sequence[str],
                     target_root: str, checkpoint: str, flag: str | None = SOFT_DELETE,
                     query_name: str | None = None, max_files_per_trigger: int | None = None,
                     on_batch_written: BatchHook | None = None, tenant_column: str | None = None,
                     where: Column | None = None, guarded: bool = False, surrogate: str | None = None,
                     settle_ties: bool = False, stamp: Column | None = None) -> Table:
    """Replicate a feed folder into a bronze table: drop pre-images, then per micro-batch the latest change
    per key is merged (delete, overwrite or insert). A first load bootstraps the table from the feed's
    schema; empty micro-batches are skipped.

    With ``tenant_column`` (part of the key) the table is kept per tenant and a micro-batch reads and
    rewrites only the tenants it carries; otherwise each micro-batch rewrites the whole table. ``where`` limits the
    changes taken. ``guarded`` keeps each key's last applied version, so a change that arrives late never overwrites a
    newer one; read such a table through ``visible``. ``surrogate`` names a column to fill with a number per row. Written rows carry the time in ``stamp``, or that of
    their micro-batch."""
    if tenant_column is not None and tenant_column not in keys:
        raise ValueError("the tenant column must be part of the key")
    if guarded and surrogate:
        raise ValueError("a guarded table keeps deleted keys, so its rows cannot carry surrogates")
    table = open_table(spark, target_root, tenant_column)
    marks = HighWaterMark(spark, f"{target_root}/issued") if surrogate else None
    stream = drop_preimages(read_feed_stream(spark, feed_path, schema, keys, max_files_per_trigger))
    if where is not None:
        stream = stream.where(where)

    def merge(current: DataFrame | None, batch: DataFrame, batch_id: int) -> DataFrame:
        clock = F.current_timestamp() if stamp is None else stamp
        if guarded:
            return apply_guarded(current, batch, keys, flag, stamp=clock)
        if marks is None:
            return apply_changes(current, batch, keys, flag, stamp=clock, settle_ties=settle_ties)
        merged, issued = apply_numbered(current, batch, keys, surrogate, marks.read(before=batch_id), flag, clock)
        marks.write(issued, batch_id)
        return merged

    def apply(batch: DataFrame, batch_id: int) -> None:
        if merge_batch(table, batch, batch_id, merge) and on_batch_written:
            on_batch_written(batch_id)

    run_available(stream, apply, checkpoint, query_name)
    return table


def fan_in_stream(spark: SparkSession, feed_path: str, schema: T.StructType, keys: Sequence[str], tenant: str,
                  catalog: str, fan_in_path: str, checkpoint: str, schema_column: str = "source_schema",
                  max_files_per_trigger: int | None = None) -> None:
    """Append one tenant's new-state change rows, tagged ``_source = <catalog>.<tenant>``, to its own fan-in
    folder, one sub-folder per micro-batch. Readers see a sub-folder once all of it is written."""
    stream = read_feed_stream(spark, feed_path, schema, keys, max_files_per_trigger)
    rows = tag_source(drop_preimages(stream.where(F.col(schema_column) == F.lit(tenant))), catalog, schema_column)
    parts = VersionedTable(spark, fan_in_path)

    def append(batch: DataFrame, batch_id: int) -> None:
        if not parts.has(batch_id) and not batch.isEmpty():
            parts.write(batch, batch_id)

    run_available(rows, append, checkpoint)


def fan_in_streams(spark: SparkSession, feed_path: str, schema: T.StructType, keys: Sequence[str],
                   tenants: Sequence[str], catalog: str, fan_in_root: str, checkpoint_root: str,
                   schema_column: str = "source_schema", parallelism: int = 4) -> None:
    """Run every tenant's fan-in stream (own checkpoint, own folder), several at a time: each stream is a
    separate query of the same session, started from its own thread. The tenants may differ from run to run: a new one
    starts at the beginning of its feed, and one that is left out keeps what it has."""
    def run(tenant: str) -> None:
        fan_in_stream(spark, feed_path, schema, keys, tenant, catalog, f"{fan_in_root}/{tenant}",
                      f"{checkpoint_root}/{tenant}", schema_column)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for f in [pool.submit(run, t) for t in tenants]:
            f.result()


def merge_fan_in_stream(spark: SparkSession, fan_in_root: str, schema: T.StructType, keys: Sequence[str],
                        target_root: str, checkpoint: str, flag: str | None = SOFT_DELETE,
                        query_name: str | None = None, tenant_column: str | None = None,
                        guarded: bool = False) -> Table:
    """Merge what the tenant fan-ins received since the last run into the unified table, all tenants at once.

    All fan-in folders are one source, so a tenant added between runs is merged like the others. With
    ``tenant_column`` only the tenants present in a micro-batch are read and rewritten; ``guarded`` as in
    ``replicate_stream``.
    """
    table = open_table(spark, target_root, tenant_column)
    pooled = spark.readStream.schema(schema).parquet(f"{fan_in_root}/*/*")

    def merge(current: DataFrame | None, batch: DataFrame, _: int) -> DataFrame:
        apply_batch = apply_guarded if guarded else apply_changes
        return apply_batch(current, batch, keys, flag, stamp=F.current_timestamp())

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, batch, batch_id, merge)

    run_available(pooled, apply, checkpoint, query_name)
    return table


def scd2_stream(spark: SparkSession, feed_path: str, schema: T.StructType, keys: Sequence[str], deletes: Column,
                root: str, checkpoint: str, start_version: int | None = None,
                except_columns: Sequence[str] = FEED_CONTROL_COLUMNS, query_name: str | None = None,
                max_files_per_trigger: int | None = None) -> HistoryTable:
    """Maintain a type-2 history under ``root`` from a feed stream: each micro-batch rebuilds the keys it touches from
    every change logged so far, keeping surrogate keys of existing versions (see ``HistoryTable``)."""
    history = HistoryTable(spark, root, keys, deletes, except_columns)
    stream = read_feed_stream(spark, feed_path, schema, keys, max_files_per_trigger)
    if start_version is not None:
        stream = stream.where(F.col(COMMIT_VERSION) >= F.lit(start_version))
    run_available(stream, history.apply, checkpoint, query_name)
    return history


def append_only_stream(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], newest_by: str,
                       root: str, checkpoint: str, tenant_column: str, query_name: str | None = None,
                       max_files_per_trigger: int | None = None) -> tuple[VersionedTable, TenantVersionedTable]:
    """Replicate a table that its source only appends to, and that has no change feed.

    Every distinct row is stored once in ``<root>/history``, one part per micro-batch. ``<root>/newest`` holds each key's
    row with the highest ``newest_by``, whatever order rows arrive in, and the number of rows the history has for the
    key. Returns both tables; the newest row of a key may be flagged as deleted.
    """
    history, newest = VersionedTable(spark, f"{root}/history"), TenantVersionedTable(spark, f"{root}/newest", tenant_column)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not history.has(batch_id):
            known = [history.path(v) for v in history.versions() if v < batch_id]
            stored = batch.sparkSession.read.parquet(*known) if known else None
            history.write(new_appended(stored, row_hash(batch), keys), batch_id)
        added = batch.sparkSession.read.parquet(history.path(batch_id))
        merge_batch(newest, added, batch_id, lambda current, rows, _: fold_appended(current, rows, keys, newest_by))

    run_available(reader.parquet(stream_path(spark, path)), apply, checkpoint, query_name)
    return history, newest


def image_stage_stream(spark: SparkSession, feed_path: str, schema: T.StructType, keys: Sequence[str], root: str,
                       checkpoint: str, watched: Sequence[str] | None = None, flag: str | None = SOFT_DELETE,
                       where: Column | None = None, settle_ties: bool = False, query_name: str | None = None,
                       max_files_per_trigger: int | None = None) -> tuple[VersionedTable, VersionedTable]:
    """Fill two stages side by side for later joins, by update and insert only; empty micro-batches are skipped.

    ``<root>/postimage`` gets each key's latest image (a delete stays as a stage row). ``<root>/preimage`` gets the state
    that a key had before its first update in the latest batch that changed ``watched`` values for good, such as the
    party an invoice moved away from; without ``watched`` columns, before any update. A stage row is replaced by newer
    versions only, so the order in which batches arrive does not matter. Returns both tables.
    """
    after, before = VersionedTable(spark, f"{root}/postimage"), VersionedTable(spark, f"{root}/preimage")
    stream = read_feed_stream(spark, feed_path, schema, keys, max_files_per_trigger)
    if where is not None:
        stream = stream.where(where)

    def upsert(stage: VersionedTable, rows: DataFrame, batch_id: int) -> None:
        merge_batch(stage, rows, batch_id, lambda current, new, _: upsert_stage(current, new, keys, order_by=COMMIT_VERSION))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(after, stage_changes(batch, keys, flag, keep_version=True, settle_ties=settle_ties), batch_id)
        upsert(before, stage_preimages(batch, keys, watched), batch_id)

    run_available(stream, apply, checkpoint, query_name)
    return after, before
