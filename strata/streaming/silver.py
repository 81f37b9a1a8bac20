"""Silver entity streams: bronze changes merged into a declared silver table through a column mapping and a
chosen merge type.

Per micro-batch: pre-images are dropped, the caller's row filter applies (before deduplication, as a silver
specification states it), each key's latest change wins, ``__operation`` carries 'delete' for deleting
changes and the change type otherwise, the caller's join adds columns of other tables, the mapping computes the declared
columns, and the merge type decides the clauses. Stages of dependent rows can follow: a batch removes the rows that
belong to its keys. A key later filtered out keeps its last passing state; express "leave the entity" as a delete
condition instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.flags import COMMIT_VERSION, DELETE, SOFT_DELETE
from strata.operators.changes import change_order, latest_per_key, silver_operation
from strata.operators.enrich import cascade
from strata.operators.merge import check_merge_type, merge_by_type
from strata.sources.feeds import drop_preimages, read_feed_stream
from strata.streaming.sink import VersionedTable
from strata.streaming.streams import merge_batch, run_available

_OP = "__operation"


@dataclass(frozen=True)
class SilverSpec:
    """What a silver stream maintains: key, declared columns (DDL), mapping target column -> expression over
    the change row, merge type and its conditions, an optional row filter, and the ordering column.

    ``join`` is a function from the deduplicated changes to joined ones, or SQL text that selects from ``{changes}``. It
    must keep ``__operation`` and one row per key."""

    keys: Sequence[str]
    columns: str
    merge_type: str
    mapping: Mapping[str, str | Column] = field(default_factory=dict)
    delete_condition: str | Column | None = f"s.{_OP} = '{DELETE}'"
    update_condition: str | Column | None = f"s.{_OP} <> '{DELETE}'"
    insert_condition: str | Column | None = f"s.{_OP} <> '{DELETE}'"
    stream_filter: str | Column | None = None
    order_by: str = COMMIT_VERSION
    flag: str | None = SOFT_DELETE
    join: Callable[[DataFrame], DataFrame] | str | None = None

    def __post_init__(self):
        check_merge_type(self.merge_type)

    def schema(self) -> T.StructType:
        return T._parse_datatype_string(self.columns)


def bootstrap(spark: SparkSession, spec: SilverSpec) -> DataFrame:
    """An empty silver table with the declared columns."""
    return spark.createDataFrame([], spec.schema())


def latest_changes(batch: DataFrame, spec: SilverSpec) -> DataFrame:
    """Each key's latest change of a batch that passes the filter, with its ``__operation``."""
    rows = drop_preimages(batch)
    if spec.stream_filter is not None:
        rows = rows.where(spec.stream_filter)
    order = change_order(rows)
    if spec.order_by != COMMIT_VERSION:
        order = [F.col(spec.order_by).desc()] + order
    return silver_operation(latest_per_key(rows, spec.keys, order), spec.flag, into=_OP)


def silver_batch(target: DataFrame, batch: DataFrame, spec: SilverSpec) -> DataFrame:
    """Apply one batch of bronze changes to the silver target."""
    latest = latest_changes(batch, spec)
    if isinstance(spec.join, str):
        latest = batch.sparkSession.sql(spec.join, changes=latest)
    elif spec.join is not None:
        latest = latest.transform(spec.join)

    def mapped_column(c: str) -> Column:
        e = spec.mapping.get(c)
        if e is None:
            return F.col(c)
        return (F.expr(e) if isinstance(e, str) else e).alias(c)

    cols = [f.name for f in spec.schema().fields]
    mapped = latest.select(*[mapped_column(c) for c in cols], F.col(_OP))
    return merge_by_type(spec.merge_type, target, mapped, spec.keys, spec.delete_condition,
                         spec.update_condition, spec.insert_condition)


def silver_stream(spark: SparkSession, source_path: str, source_schema: T.StructType, spec: SilverSpec,
                  target_root: str, checkpoint: str, query_name: str | None = None,
                  max_files_per_trigger: int | None = None,
                  stages: Mapping[str, Sequence[str]] | None = None,
                  on_batch_written: Callable[[int], None] | None = None) -> VersionedTable:
    """Run a silver stream to catch up and stop. The merge type is checked before the stream starts.

    ``stages`` maps the root of each dependent stage (a ``VersionedTable`` filled before) to the columns that it shares
    with the batch: rows with the values of any change, deleting or not, are removed. The target is written first, then
    ``on_batch_written`` is called, then the stages. Each of them keeps its own record of batches, so after a crash in
    between the retried batch does only what was left undone.
    """
    check_merge_type(spec.merge_type)
    table = VersionedTable(spark, target_root)
    dependents = [(VersionedTable(spark, root), list(on)) for root, on in (stages or {}).items()]
    stream = read_feed_stream(spark, source_path, source_schema, spec.keys, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        first = bootstrap(batch.sparkSession, spec)
        if merge_batch(table, batch, batch_id, lambda current, rows, _: silver_batch(
                first if current is None else current, rows, spec)) and on_batch_written:
            on_batch_written(batch_id)
        for stage, on in dependents:
            if stage.read(before=batch_id) is not None:
                merge_batch(stage, latest_changes(batch, spec), batch_id, lambda current, rows, _: cascade(current, rows, on))

    run_available(stream, apply, checkpoint, query_name)
    return table
