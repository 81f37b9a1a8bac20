"""Bronze replication: a change feed becomes a live replica keyed like its source table.

``apply_changes`` is the merge every bronze load runs: per key the latest change of the batch wins; a matched
deleting change removes the row, any other matched change overwrites every column (the later batch wins),
and an unmatched non-deleting change is inserted. Replicating a whole feed is ``apply_changes`` onto an empty
target; splitting the feed into batches of rising versions gives the same rows.

Many tenants' copies of a table are replicated in one plan: the tenant column is part of the key, so equal
ids of different tenants never meet, and the work is partitioned across tenants instead of looping over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.flags import (
    COMMIT_VERSION,
    CONNECTOR_COLUMNS,
    FEED_CONTROL_COLUMNS,
    OPERATION,
    SOFT_DELETE,
    SYNCED,
    deleting,
    operation_code,
)
from strata.operators.changes import latest_change
from strata.operators.keys import issue_numbers
from strata.operators.merge import Delete, Insert, Update, plan_merge
from strata.sources.feeds import snapshot_as_feed, validate_feed

BRONZE_STAMP = "_bronzeUpdateDate"
SOURCE = "_source"
_DELETING = "__deleting"


def prepare_changes(feed: DataFrame, keys: Sequence[str], flag: str | None = SOFT_DELETE,
                    keep_flag: bool = False, stamp: Column | None = None,
                    stamp_column: str = BRONZE_STAMP, version_as: str | None = None,
                    settle_ties: bool = False) -> DataFrame:
    """Reduce a batch of feed rows to the source of an apply-changes merge.

    Per key the latest change (pre-images ignored, highest version wins); ``__deleting`` tells whether it
    removes the key (a hard delete, or a set ``flag`` when one is given); ``_operation`` is its bronze code.
    Feed and connector columns are dropped (the flag is kept when ``keep_flag``), and the load stamp is added.
    """
    flag = flag if flag and flag in feed.columns else None
    latest = latest_change(feed, keys, settle_ties=settle_ties)
    latest = latest.withColumns({_DELETING: deleting(flag), OPERATION: operation_code(flag)})
    if version_as:
        latest = latest.withColumn(version_as, F.col(COMMIT_VERSION))
    drop = set(FEED_CONTROL_COLUMNS) | {SYNCED}
    if not keep_flag:
        drop |= {SOFT_DELETE}
    out = latest.drop(*[c for c in drop if c in latest.columns])
    if stamp is not None:
        out = out.withColumn(stamp_column, stamp.cast("timestamp"))
    return out


def apply_changes(target: DataFrame | None, feed: DataFrame, keys: Sequence[str], flag: str | None = SOFT_DELETE,
                  keep_flag: bool = False, stamp: Column | None = None, stamp_column: str = BRONZE_STAMP,
                  settle_ties: bool = False) -> DataFrame:
    """Apply one batch of feed rows to a bronze target (``None`` for the first load). The later batch wins;
    for batches that may arrive out of order use ``apply_guarded``."""
    source = prepare_changes(feed, keys, flag, keep_flag, stamp, stamp_column, settle_ties=settle_ties)
    if target is None:
        # First load: merging into an empty table inserts exactly the non-deleting changes, one per key, so
        # no join is planned and the result keeps the hash partitioning on the key for the next merge.
        return source.where(~F.col(_DELETING)).drop(_DELETING)
    return plan_apply(target, source, keys).result()


def plan_apply(target: DataFrame, source: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()):
    """The apply-changes merge of a prepared source (see ``prepare_changes``) into ``target``: a matched
    deleting change removes the row, any other match overwrites it (but for the columns in ``keep``), an
    unmatched live change is inserted."""
    deleting_row = F.col(f"s.{_DELETING}")
    return plan_merge(target, source, keys, matched=[Delete(deleting_row), Update(set={c: f"t.`{c}`" for c in keep})],
                      not_matched=[Insert(~deleting_row)])


def apply_numbered(target: DataFrame | None, feed: DataFrame, keys: Sequence[str], surrogate: str, issued: int,
                   flag: str | None = SOFT_DELETE, stamp: Column | None = None) -> tuple[DataFrame, int]:
    """Apply a batch as ``apply_changes`` does and fill the column ``surrogate`` of the rows it inserts.

    A row keeps its number until it is deleted; numbers above ``issued`` go to new rows, also to a key that comes back
    after its row was deleted. Returns the new target and the new high-water mark. Only keys are looked up to find the
    new rows, so the target's other columns are read once.
    """
    source = prepare_changes(feed, keys, flag, False, stamp)
    new = source.where(~F.col(_DELETING)).select(*keys)
    if target is not None:
        new = new.join(target.select(*keys), list(keys), "left_anti")
    numbers, issued = issue_numbers(new, issued, surrogate)
    source = source.join(numbers, list(keys), "left").select(*keys, surrogate, *[c for c in source.columns if c not in keys])
    if target is None:
        return source.where(~F.col(_DELETING)).drop(_DELETING), issued
    return plan_apply(target, source, keys, keep=[surrogate]).result(), issued


APPLIED_VERSION = "_applied_version"
TOMBSTONE = "_tombstone"


def apply_guarded(state: DataFrame | None, feed: DataFrame, keys: Sequence[str], flag: str | None = SOFT_DELETE,
                  stamp: Column | None = None, stamp_column: str = BRONZE_STAMP) -> DataFrame:
    """Apply a batch with a version guard, in any batch order.

    The state keeps, per key, the highest version applied (``_applied_version``) and a ``_tombstone`` flag: a
    deleting change removes the row from view but leaves a marker, so an older change arriving later cannot
    resurrect it. A change applies only when its version is above the key's applied version.
    ``visible(state)`` is the replica.
    """
    source = prepare_changes(feed, keys, flag, False, stamp, stamp_column, version_as=APPLIED_VERSION)
    source = source.withColumn(TOMBSTONE, F.col(_DELETING))
    if state is None:
        state = source.drop(_DELETING).limit(0)
    newer = F.col(f"s.{APPLIED_VERSION}") > F.col(f"t.{APPLIED_VERSION}")
    return plan_merge(state, source, keys, matched=[Update(newer)], not_matched=[Insert()]).result()


def visible(state: DataFrame) -> DataFrame:
    """The live rows of a guarded state, without its bookkeeping columns."""
    return state.where(~F.col(TOMBSTONE)).drop(TOMBSTONE, APPLIED_VERSION)


def replicate(feed: DataFrame, keys: Sequence[str], flag: str | None = SOFT_DELETE, keep_flag: bool = False,
              stamp: Column | None = None, stamp_column: str = BRONZE_STAMP, settle_ties: bool = False) -> DataFrame:
    """Live replica of a whole feed: one row per key whose latest change does not delete."""
    validate_feed(feed, keys)
    return apply_changes(None, feed, keys, flag, keep_flag, stamp, stamp_column, settle_ties=settle_ties)


def tag_source(df: DataFrame, catalog: str, schema_column: str = "source_schema", into: str = SOURCE) -> DataFrame:
    """Replace the tenant schema column by the lineage tag ``<catalog>.<schema>``, placed first."""
    tagged = df.withColumn(into, F.concat(F.lit(f"{catalog}."), F.col(schema_column)))
    rest = [c for c in df.columns if c != schema_column]
    return tagged.select(into, *rest)


def purge_orphans(target: DataFrame, raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the target rows whose key still exists in ``raw`` (any flag); plain equality, so NULL keys go."""
    return target.join(raw.select(*keys), list(keys), "left_semi")


def purge_tenant_orphans(target: DataFrame, raw: DataFrame, keys: Sequence[str], tenant_column: str,
                         tenant: str) -> DataFrame:
    """Purge orphans of one tenant only; every other tenant's rows stay exactly as they are."""
    mine = F.coalesce(F.col(tenant_column) == F.lit(tenant), F.lit(False))
    present = raw.where(mine).select(*keys).dropDuplicates().withColumn("__present", F.lit(True))
    return target.join(present, list(keys), "left").where(~mine | F.col("__present")).select(*target.columns)


def resync(target: DataFrame, snapshot: DataFrame, keys: Sequence[str], tenant_column: str,
           flag: str | None = SOFT_DELETE, stamp: Column | None = None, stamp_column: str = BRONZE_STAMP,
           clock: Column | None = None) -> DataFrame:
    """Repair a replica after its source was reloaded wholesale.

    Every snapshot row is replayed once as an insert change (a set flag removes its key), and rows of the snapshot's
    tenants whose key it lacks are purged: what remains of these tenants is what the replay inserts. Tenants absent
    from the snapshot keep their rows untouched. Columns that only the replica has stay with their keys.
    """
    replayed = apply_changes(None, snapshot_as_feed(snapshot, clock), keys, flag, False, stamp, stamp_column)
    own = [c for c in target.columns if c not in replayed.columns]
    if own:
        replayed = replayed.join(target.select(*keys, *own), list(keys), "left")
    untouched = target.join(snapshot.select(tenant_column).dropDuplicates(), [tenant_column], "left_anti")
    return untouched.select(*target.columns).unionByName(replayed, allowMissingColumns=True)


def key_first_layout(raw: DataFrame, primary_keys: Sequence[str], foreign_keys: Sequence[str] = (),
                     catalog: str | None = None, schema_column: str = "source_schema",
                     drop: Sequence[str] = CONNECTOR_COLUMNS, lower_case: bool = True,
                     surrogate: str | None = None) -> DataFrame:
    """Lay out a raw table for bronze: lineage tag, optional surrogate, primary keys, foreign keys, then the
    other columns in table order; connector columns removed; names lower-cased when asked.

    Key names are matched to the table's columns ignoring case.
    """
    by_lower = {c.lower(): c for c in raw.columns}

    def resolve(name: str) -> str:
        if name.lower() not in by_lower:
            raise ValueError(f"key column {name} is not in the table")
        return by_lower[name.lower()]

    df = raw
    head: list[str] = []
    if catalog is not None:
        df = df.withColumn(SOURCE, F.concat(F.lit(f"{catalog}."), F.col(schema_column)))
        head.append(SOURCE)
    if surrogate:
        head.append(surrogate)
    pks = [resolve(k) for k in primary_keys]
    fks = [c for c in (resolve(k) for k in foreign_keys) if c not in pks]
    skip = {c.lower() for c in drop} | ({schema_column.lower()} if catalog is not None else set())
    rest = [c for c in raw.columns if c not in pks and c not in fks and c.lower() not in skip]
    ordered = head + pks + fks + rest
    return df.select(*[F.col(c).alias(c.lower() if lower_case else c) for c in ordered])
