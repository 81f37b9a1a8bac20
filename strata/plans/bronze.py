"""Bronze jobs over the invoice, party and line feeds: replicas, feed views, snapshots and repairs.

Each job takes a session and the folder holding the tables and returns a lazy DataFrame. The SQL constants
beside some jobs state the same result in plain SQL over the same tables; the tests run them on DuckDB and
compare.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.flags import COMMIT_TIMESTAMP, COMMIT_VERSION, OPERATION, SOFT_DELETE
from strata.operators import changes as ch
from strata.operators.keys import assign_surrogate_keys
from strata.operators.replicate import (
    apply_changes,
    apply_guarded,
    key_first_layout,
    plan_apply,
    prepare_changes,
    purge_orphans,
    purge_tenant_orphans,
    replicate,
    visible,
)
from strata.plans.billing import (
    INVOICE_COLUMNS,
    INVOICE_KEYS,
    INVOICE_PAYLOAD,
    PARTY_KEYS,
    bronze_table,
    committed_before,
    committed_from,
    feed,
    invoice_replica,
    live_raw,
    party_replica,
    run_clock,
    started_now,
    utc,
)
from strata.sources.catalog import table_keys
from strata.sources.feeds import drop_preimages as drop_preimage_rows
from strata.sources.feeds import from_version
from strata.sources.feeds import snapshot_as_feed as as_feed
from strata.session import run_folder
from strata.sources.tables import read_table, table_path
from strata.streaming import recovery
from strata.streaming.sink import HighWaterMark, TenantVersionedTable, VersionedTable

# Shared SQL: each invoice key's latest change, pre-images ignored, highest version first, and within a
# version an insert or post-image before a delete.
LATEST_INVOICE_CHANGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_schema, invoice_id
                               ORDER BY _commit_version DESC, (_change_type = 'delete'), _change_type DESC) AS rn
  FROM invoice_changes WHERE _change_type IN ('insert', 'update_postimage', 'delete')) WHERE rn = 1
"""
# A change deletes when it is a hard delete or carries a non-zero soft-delete flag.
INVOICE_DELETES_SQL = "(_change_type = 'delete' OR coalesce(_fivetran_deleted <> 0, false))"
LIVE_INVOICE_REPLICA_SQL = f"""
SELECT source_schema, invoice_id, party_id, status, currency, amount, issued_at, due_date, notes, updated_at,
       CASE _change_type WHEN 'insert' THEN 'I' ELSE 'U' END AS _operation
FROM ({LATEST_INVOICE_CHANGE_SQL}) WHERE NOT {INVOICE_DELETES_SQL}
"""


def replicate_table(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Bronze replica of each tenant's invoice table, kept up by one stream over all tenants' changes.

    ``state`` names the folder that holds tables and progress; a later run with the same folder takes up the changes
    since. Without it the run starts afresh.
    """
    return bronze_table(spark, root, "invoice_changes", state or run_folder(spark, "replicate_table"))


def replicate_composite_key(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Bronze replica of the invoice-line tables, keyed by (tenant, invoice, line); a true flag deletes.

    Rows without a line number are not applied. ``state`` as in ``replicate_table``.
    """
    return bronze_table(spark, root, "line_changes", state or run_folder(spark, "replicate_composite_key"))


RELOADED_AT = datetime(2026, 4, 1, tzinfo=timezone.utc)  # when the raw invoice tables were loaded anew


def replicate_through_reload(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The invoice replica, carried across the reload of its source: repaired once from the raw tables, then kept up with
    the changes since. ``state`` as in ``replicate_table``."""
    folder = state or run_folder(spark, "replicate_through_reload")
    table = recovery.replicate_through_reload(
        spark, table_path(root, "invoice_changes"), feed(spark, root, "invoice_changes").schema, INVOICE_KEYS,
        read_table(spark, root, "invoice_raw"), RELOADED_AT, folder, "source_schema", stamp=started_now())
    return table.read()


def drop_preimages(spark: SparkSession, root: str) -> DataFrame:
    """The invoice change rows that carry a key's new state."""
    return drop_preimage_rows(feed(spark, root, "invoice_changes"))


DROP_PREIMAGES_SQL = "SELECT * FROM invoice_changes WHERE _change_type IN ('insert', 'delete', 'update_postimage')"


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice key's most recent change by commit version (deleting changes kept)."""
    return ch.latest_change(feed(spark, root, "invoice_changes"), INVOICE_KEYS)


LATEST_PER_KEY_SQL = LATEST_INVOICE_CHANGE_SQL


def latest_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice key's row with the latest business time ``updated_at``."""
    return ch.latest_by_column(feed(spark, root, "invoice_changes"), INVOICE_KEYS, "updated_at")


LATEST_BY_COLUMN_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_schema, invoice_id
                               ORDER BY updated_at DESC NULLS LAST, _commit_version DESC,
                                        (_change_type = 'delete'), _change_type DESC) AS rn
  FROM invoice_changes WHERE _change_type IN ('insert', 'update_postimage', 'delete')) WHERE rn = 1
"""


def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    """The one-letter bronze operation code of each invoice key's latest change."""
    latest = ch.classify(ch.latest_change(feed(spark, root, "invoice_changes"), INVOICE_KEYS))
    return latest.select(*INVOICE_KEYS, COMMIT_VERSION, "_change_type", SOFT_DELETE, OPERATION)


CLASSIFY_CHANGES_SQL = f"""
SELECT source_schema, invoice_id, _commit_version, _change_type, _fivetran_deleted,
       CASE WHEN coalesce(_fivetran_deleted <> 0, false) THEN 'D' WHEN _change_type = 'delete' THEN 'D'
            WHEN _change_type = 'update_postimage' THEN 'U' WHEN _change_type = 'insert' THEN 'I' END AS _operation
FROM ({LATEST_INVOICE_CHANGE_SQL})
"""


def live_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw invoice rows live at the source (soft-delete flag 0 or NULL)."""
    return live_raw(read_table(spark, root, "invoice_raw"))


LIVE_RAW_ROWS_SQL = "SELECT * FROM invoice_raw WHERE coalesce(_fivetran_deleted = 0, true)"


def feed_from_version(spark: SparkSession, root: str, start_version: int = 1) -> DataFrame:
    """The party feed from a starting commit version on."""
    return from_version(feed(spark, root, "party_changes"), start_version)


FEED_FROM_VERSION_SQL = "SELECT * FROM party_changes WHERE _commit_version >= 1"


def snapshot_as_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw invoice snapshot presented as a feed of inserts at version 0, stamped with the run clock."""
    return as_feed(read_table(spark, root, "invoice_raw"), run_clock())


def earliest_preimage(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice's state before its first update in the feed."""
    pre = ch.earliest_preimage(feed(spark, root, "invoice_changes"), INVOICE_KEYS)
    return pre.select(*INVOICE_COLUMNS, COMMIT_VERSION)


EARLIEST_PREIMAGE_SQL = """
SELECT source_schema, invoice_id, party_id, status, currency, amount, issued_at, due_date, notes, updated_at,
       _commit_version
FROM invoice_changes WHERE _change_type = 'update_preimage'
QUALIFY row_number() OVER (PARTITION BY source_schema, invoice_id ORDER BY _commit_version) = 1
"""


def vanished_values(spark: SparkSession, root: str) -> DataFrame:
    """Invoice-party assignments replaced by an update and never restored by a later image."""
    return ch.vanished_values(feed(spark, root, "invoice_changes"), ["source_schema", "invoice_id", "party_id"])


VANISHED_VALUES_SQL = """
SELECT source_schema, invoice_id, party_id FROM invoice_changes WHERE _change_type = 'update_preimage'
EXCEPT
SELECT source_schema, invoice_id, party_id FROM invoice_changes WHERE _change_type = 'update_postimage'
"""


def _as_of(spark: SparkSession, root: str, moment) -> DataFrame:
    f = feed(spark, root, "invoice_changes").where(F.col(COMMIT_TIMESTAMP) <= moment)
    return replicate(f, INVOICE_KEYS, SOFT_DELETE)


def as_of_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The invoice tables as they stood at 2026-03-15 00:00 UTC, rebuilt from the feed."""
    return _as_of(spark, root, utc(2026, 3, 15))


def _as_of_sql(moment: str) -> str:
    return LIVE_INVOICE_REPLICA_SQL.replace(
        "FROM invoice_changes WHERE", f"FROM invoice_changes WHERE _commit_timestamp <= TIMESTAMPTZ '{moment}' AND")


AS_OF_SNAPSHOT_SQL = _as_of_sql("2026-03-15 00:00:00+00")


def changes_between(spark: SparkSession, root: str) -> DataFrame:
    """Net invoice changes between 2026-03-01 and 2026-04-01 (UTC), one set of change rows per key."""
    old = _as_of(spark, root, utc(2026, 3, 1))
    new = _as_of(spark, root, utc(2026, 4, 1))
    return ch.diff(old, new, INVOICE_KEYS, INVOICE_PAYLOAD)


def diff_sql(old: str, new: str) -> str:
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in INVOICE_PAYLOAD)
    o_cols = ", ".join(f"o.{c}" for c in INVOICE_PAYLOAD)
    n_cols = ", ".join(f"n.{c}" for c in INVOICE_PAYLOAD)
    return f"""
WITH o AS ({old}), n AS ({new})
SELECT n.source_schema, n.invoice_id, {n_cols}, 'insert' AS _change_type FROM n ANTI JOIN o USING (source_schema, invoice_id)
UNION ALL
SELECT o.source_schema, o.invoice_id, {o_cols}, 'delete' FROM o ANTI JOIN n USING (source_schema, invoice_id)
UNION ALL
SELECT o.source_schema, o.invoice_id, {o_cols}, 'update_preimage' FROM o JOIN n USING (source_schema, invoice_id) WHERE {differs}
UNION ALL
SELECT n.source_schema, n.invoice_id, {n_cols}, 'update_postimage' FROM o JOIN n USING (source_schema, invoice_id) WHERE {differs}
"""


CHANGES_BETWEEN_SQL = diff_sql(_as_of_sql("2026-03-01 00:00:00+00"), _as_of_sql("2026-04-01 00:00:00+00"))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Change rows that turn the bronze invoice replica into the reloaded raw snapshot."""
    old = invoice_replica(spark, root)
    new = live_raw(read_table(spark, root, "invoice_raw"))
    return ch.diff(old, new, INVOICE_KEYS, INVOICE_PAYLOAD)


SNAPSHOT_DIFF_SQL = diff_sql(LIVE_INVOICE_REPLICA_SQL,
                              "SELECT * FROM invoice_raw WHERE coalesce(_fivetran_deleted = 0, true)")


def _april_target_and_batch(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Target: the replica of commits before 2026-04-01 UTC; batch: the feed rows committed from then on."""
    cut = utc(2026, 4, 1)
    target = invoice_replica(spark, root, before=cut)
    batch = committed_from(feed(spark, root, "invoice_changes"), cut)
    return target, batch


def apply_changes_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply the batch of invoice changes from 2026-04-01 on to the replica of the earlier ones."""
    target, batch = _april_target_and_batch(spark, root)
    return apply_changes(target, batch, INVOICE_KEYS, SOFT_DELETE)


def apply_hard_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Replica honouring only hard deletes: soft-deleted rows stay, with their flag."""
    return replicate(feed(spark, root, "invoice_changes"), INVOICE_KEYS, flag=None, keep_flag=True).select(
        *INVOICE_COLUMNS, SOFT_DELETE, OPERATION)


APPLY_HARD_DELETES_SQL = f"""
SELECT source_schema, invoice_id, party_id, status, currency, amount, issued_at, due_date, notes, updated_at,
       _fivetran_deleted, CASE _change_type WHEN 'insert' THEN 'I' ELSE 'U' END AS _operation
FROM ({LATEST_INVOICE_CHANGE_SQL}) WHERE _change_type <> 'delete'
"""


def merge_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """The change rows one apply-changes merge performed, as the replica's own feed for the next layer."""
    target, batch = _april_target_and_batch(spark, root)
    plan = plan_apply(target, prepare_changes(batch, INVOICE_KEYS, SOFT_DELETE), INVOICE_KEYS)
    return plan.changes().select(*INVOICE_COLUMNS, "_change_type")


def sequence_guarded_apply(spark: SparkSession, root: str) -> DataFrame:
    """Apply the later half of the feed first and the earlier half second, with the version guard."""
    cut = utc(2026, 4, 1)
    f = feed(spark, root, "invoice_changes")
    state = apply_guarded(None, committed_from(f, cut), INVOICE_KEYS, SOFT_DELETE)
    state = apply_guarded(state, committed_before(f, cut), INVOICE_KEYS, SOFT_DELETE)
    return visible(state).select(*INVOICE_COLUMNS, OPERATION)


SEQUENCE_GUARDED_APPLY_SQL = LIVE_INVOICE_REPLICA_SQL


def purge_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    """The invoice replica without rows whose key is gone from the raw table."""
    return purge_orphans(invoice_replica(spark, root, stamp=run_clock()), read_table(spark, root, "invoice_raw"),
                         INVOICE_KEYS)


def purge_tenant_orphans_job(spark: SparkSession, root: str, tenant: str = "erp_t002") -> DataFrame:
    """The invoice replica after purging the orphans of one tenant only."""
    return purge_tenant_orphans(invoice_replica(spark, root, stamp=run_clock()),
                                read_table(spark, root, "invoice_raw"), INVOICE_KEYS, "source_schema", tenant)


def resync_after_reload(spark: SparkSession, root: str) -> DataFrame:
    """Repair the bronze invoice replica after a wholesale reload of the raw tables: purge, then replay once.

    The repaired table has a location of its own, from which a stream with a fresh checkpoint can go on.
    """
    folder, clock = run_folder(spark, "resync_after_reload"), started_now()
    bronze_table(spark, root, "invoice_changes", folder, stamp=clock)
    damaged = TenantVersionedTable(spark, f"{folder}/invoice_changes", "source_schema")
    return recovery.resync_into(spark, damaged, read_table(spark, root, "invoice_raw"), INVOICE_KEYS, "source_schema",
                                f"{folder}/repaired", stamp=clock).read()


def adopt_source_without_feed(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Replica of raw invoice tables that expose no feed: the first snapshot loads as inserts.

    A later run with the same ``state`` folder applies only what differs in the snapshot it finds.
    """
    replica = VersionedTable(spark, state or run_folder(spark, "adopt_source_without_feed"))
    return recovery.adopt_snapshot(replica, read_table(spark, root, "invoice_raw"), INVOICE_KEYS, INVOICE_PAYLOAD)


def key_first_layout_job(spark: SparkSession, root: str, catalog: str = "raw") -> DataFrame:
    """The raw invoice table laid out for bronze: lineage tag, primary keys, foreign keys, then the rest."""
    pks, fks = table_keys(read_table(spark, root, "data_dictionary"), "invoice")
    return key_first_layout(read_table(spark, root, "invoice_raw"), pks, fks, catalog=catalog)


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys of live invoices over two runs: keys numbered in the first run keep their number, new
    keys get numbers above every number issued before."""
    folder = run_folder(spark, "surrogate_keys")
    table, marks = VersionedTable(spark, f"{folder}/mapping"), HighWaterMark(spark, f"{folder}/issued")
    for run, before in enumerate((utc(2026, 4, 1), None)):
        live = invoice_replica(spark, root, before=before)
        mapping, issued = assign_surrogate_keys(live, INVOICE_KEYS, previous=table.read(), issued=marks.read())
        marks.write(issued, run)
        table.write(mapping, run)
    return table.read()


def live_invoices_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Live invoices and their total amount per party segment and currency, after replaying both feeds."""
    inv = invoice_replica(spark, root).where(F.col("party_id").isNotNull())
    party = party_replica(spark, root).select(*PARTY_KEYS, "segment")
    joined = inv.join(party, PARTY_KEYS, "inner")
    return (joined.groupBy(F.lower(F.trim("segment")).alias("segment"), F.upper(F.trim("currency")).alias("currency"))
            .agg(F.count(F.lit(1)).alias("live_invoices"), F.sum("amount").cast("decimal(28,2)").alias("total_amount")))


LIVE_INVOICES_BY_SEGMENT_SQL = f"""
WITH inv AS ({LIVE_INVOICE_REPLICA_SQL}),
party AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_schema, party_id
                                 ORDER BY _commit_version DESC, (_change_type = 'delete'), _change_type DESC) AS rn
    FROM party_changes WHERE _change_type IN ('insert', 'update_postimage', 'delete'))
  WHERE rn = 1 AND NOT (_change_type = 'delete' OR coalesce(_fivetran_deleted, false)))
SELECT lower(trim(p.segment)) AS segment, upper(trim(i.currency)) AS currency, count(*) AS live_invoices,
       CAST(sum(i.amount) AS DECIMAL(28,2)) AS total_amount
FROM inv i JOIN party p ON p.source_schema = i.source_schema AND p.party_id = i.party_id
GROUP BY ALL
"""


_APRIL_SQL = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
BEFORE_RELOAD_REPLICA_SQL = LIVE_INVOICE_REPLICA_SQL.replace(
    "FROM invoice_changes WHERE", f"FROM invoice_changes WHERE _commit_timestamp < {_APRIL_SQL} AND")
_FROM_APRIL_LATEST_SQL = f"""
SELECT *, {INVOICE_DELETES_SQL} AS deleting FROM (
  SELECT * FROM invoice_changes
  WHERE _commit_timestamp >= {_APRIL_SQL} AND _change_type IN ('insert', 'update_postimage', 'delete')
  QUALIFY row_number() OVER (PARTITION BY source_schema, invoice_id
                             ORDER BY _commit_version DESC, (_change_type = 'delete'), _change_type DESC) = 1)
"""
_T = ", ".join(f"t.{c}" for c in INVOICE_COLUMNS)
_S = ", ".join(f"s.{c}" for c in INVOICE_COLUMNS)

# Batch from April applied to the replica of earlier commits: keys the batch touches take its latest change
# (or go, if it deletes); the rest keep their rows and codes.
APPLY_CHANGES_SQL = f"""
WITH t AS ({BEFORE_RELOAD_REPLICA_SQL}), s AS ({_FROM_APRIL_LATEST_SQL})
SELECT {_T}, t._operation FROM t ANTI JOIN s USING (source_schema, invoice_id)
UNION ALL
SELECT {_S}, CASE s._change_type WHEN 'insert' THEN 'I' ELSE 'U' END FROM s WHERE NOT s.deleting
"""
# The change rows of that merge: inserts, overwrite image pairs and deletes.
MERGE_CHANGE_FEED_SQL = f"""
WITH t AS ({BEFORE_RELOAD_REPLICA_SQL}), s AS ({_FROM_APRIL_LATEST_SQL})
SELECT {_S}, 'insert' AS _change_type FROM s ANTI JOIN t USING (source_schema, invoice_id) WHERE NOT s.deleting
UNION ALL
SELECT {_T}, 'update_preimage' FROM t JOIN s USING (source_schema, invoice_id) WHERE NOT s.deleting
UNION ALL
SELECT {_S}, 'update_postimage' FROM t JOIN s USING (source_schema, invoice_id) WHERE NOT s.deleting
UNION ALL
SELECT {_T}, 'delete' FROM t JOIN s USING (source_schema, invoice_id) WHERE s.deleting
"""
# The raw invoice table laid out key first with its lineage tag.
KEY_FIRST_LAYOUT_SQL = """
SELECT 'raw.' || source_schema AS _source, invoice_id, party_id, status, currency, amount, issued_at, due_date,
       notes, updated_at
FROM invoice_raw
"""

# Statements for jobs that also stamp their rows with the run clock; compare them without the stamp.
REPLICATE_TABLE_SQL = LIVE_INVOICE_REPLICA_SQL
PURGE_ORPHANS_SQL = f"""
SELECT * FROM ({LIVE_INVOICE_REPLICA_SQL}) r
WHERE EXISTS (SELECT 1 FROM invoice_raw w WHERE w.source_schema = r.source_schema AND w.invoice_id = r.invoice_id)
"""
PURGE_TENANT_ORPHANS_SQL = f"""
SELECT * FROM ({LIVE_INVOICE_REPLICA_SQL}) r
WHERE r.source_schema <> 'erp_t002'
   OR EXISTS (SELECT 1 FROM invoice_raw w WHERE w.source_schema = r.source_schema AND w.invoice_id = r.invoice_id)
"""
ADOPT_SOURCE_WITHOUT_FEED_SQL = """
SELECT DISTINCT source_schema, invoice_id, party_id, status, currency, amount, issued_at, due_date, notes, updated_at,
       'I' AS _operation
FROM invoice_raw WHERE coalesce(_fivetran_deleted = 0, true)
"""
RESYNC_AFTER_RELOAD_SQL = f"""
SELECT * FROM ({LIVE_INVOICE_REPLICA_SQL}) r
WHERE r.source_schema NOT IN (SELECT source_schema FROM invoice_raw)
UNION ALL
{ADOPT_SOURCE_WITHOUT_FEED_SQL}
"""
# Before the reload the feed, at the reload the snapshot, and from then on the latest change of each key since.
REPLICATE_THROUGH_RELOAD_SQL = f"""
WITH later AS ({_FROM_APRIL_LATEST_SQL}),
repaired AS (
  SELECT * FROM ({BEFORE_RELOAD_REPLICA_SQL}) WHERE source_schema NOT IN (SELECT source_schema FROM invoice_raw)
  UNION ALL
  {ADOPT_SOURCE_WITHOUT_FEED_SQL})
SELECT * FROM repaired ANTI JOIN later USING (source_schema, invoice_id)
UNION ALL
SELECT {_S}, CASE s._change_type WHEN 'insert' THEN 'I' ELSE 'U' END FROM later s WHERE NOT s.deleting
"""
REPLICATE_COMPOSITE_KEY_SQL = """
SELECT source_schema, invoice_id, line_no, sku, description, qty, unit_price, discount_pct,
       CASE _change_type WHEN 'insert' THEN 'I' ELSE 'U' END AS _operation
FROM line_changes
WHERE line_no IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
QUALIFY row_number() OVER (PARTITION BY source_schema, invoice_id, line_no
                           ORDER BY _commit_version DESC, (_change_type = 'delete'), _change_type DESC, _fivetran_synced DESC NULLS LAST, invoice_id DESC NULLS LAST, line_no DESC NULLS LAST, sku DESC NULLS LAST, description DESC NULLS LAST, qty DESC NULLS LAST, unit_price DESC NULLS LAST, discount_pct DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST, _commit_timestamp DESC NULLS LAST) = 1
    AND NOT (_change_type = 'delete' OR coalesce(_fivetran_deleted, false))
"""
