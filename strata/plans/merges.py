"""Silver merge jobs: each merge shape applied to the invoice replica.

The target is the invoice replica of commits before 2026-04-01 UTC; the source is each key's latest change
from then on, with ``__deleting`` telling whether it removes the key. Each job returns the target after its
merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.flags import OPERATION, SOFT_DELETE
from strata.operators import merge as mg
from strata.operators.replicate import apply_changes, prepare_changes, replicate
from strata.plans.billing import (
    INVOICE_COLUMNS,
    INVOICE_KEYS,
    LINE_COLUMNS,
    LINE_KEYS,
    PARTY_KEYS,
    SETTLE_LINE_TIES,
    committed_before,
    committed_from,
    feed,
    invoice_replica,
    line_feed,
    party_replica,
    utc,
)
from strata.plans.bronze import INVOICE_DELETES_SQL, LIVE_INVOICE_REPLICA_SQL
from strata.sources.tables import read_table

_DEL = "s.__deleting"


def _target_and_source(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    cut = utc(2026, 4, 1)
    target = invoice_replica(spark, root, before=cut).select(*INVOICE_COLUMNS)
    batch = committed_from(feed(spark, root, "invoice_changes"), cut)
    source = prepare_changes(batch, INVOICE_KEYS, SOFT_DELETE).select(*INVOICE_COLUMNS, "__deleting")
    return target, source


def merge_delete(spark: SparkSession, root: str) -> DataFrame:
    """Remove the target rows whose key the batch deletes; nothing else changes."""
    target, source = _target_and_source(spark, root)
    return mg.merge_delete(target, source, INVOICE_KEYS, condition=_DEL)


def merge_delete_update(spark: SparkSession, root: str) -> DataFrame:
    """Matched deletes remove, other matches overwrite the payload; unmatched source rows are ignored."""
    target, source = _target_and_source(spark, root)
    return mg.merge_delete_update(target, source, INVOICE_KEYS, delete_condition=_DEL)


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Update or insert from non-deleting source rows; deleting rows change nothing."""
    target, source = _target_and_source(spark, root)
    return mg.merge_upsert(target, source, INVOICE_KEYS, update_condition=f"NOT {_DEL}",
                           insert_condition=f"NOT {_DEL}")


def merge_all_clauses(spark: SparkSession, root: str) -> DataFrame:
    """Delete, then update only when the source is not older in business time, then insert."""
    target, source = _target_and_source(spark, root)
    return mg.merge_all_clauses(target, source, INVOICE_KEYS, delete_condition=_DEL,
                                update_condition="s.updated_at >= t.updated_at", insert_condition=f"NOT {_DEL}")


def merge_full_sync(spark: SparkSession, root: str) -> DataFrame:
    """Make the whole-feed replica follow the raw snapshot: update, insert, and delete keys the raw lacks.
    A soft-deleted raw row neither updates nor inserts, and leaves a matched row as it is."""
    target = invoice_replica(spark, root).select(*INVOICE_COLUMNS)
    raw = read_table(spark, root, "invoice_raw").dropDuplicates(INVOICE_KEYS)  # rows of one key are copies
    source = raw.select(*INVOICE_COLUMNS, F.coalesce(F.col(SOFT_DELETE).cast("boolean"), F.lit(False))
                        .alias("__deleting"))
    return mg.merge_full_sync(target, source, INVOICE_KEYS, update_condition=f"NOT {_DEL}",
                              insert_condition=f"NOT {_DEL}")


def merge_update(spark: SparkSession, root: str) -> DataFrame:
    """Refresh party name and segment on silver invoices from the current party table."""
    cut = utc(2026, 4, 1)
    invoices = invoice_replica(spark, root, before=cut).select(*INVOICE_COLUMNS)
    old_party = party_replica(spark, root, before=cut).select(*PARTY_KEYS, "party_name", "segment")
    target = invoices.join(old_party, PARTY_KEYS, "left").select(*INVOICE_COLUMNS, "party_name", "segment")
    source = party_replica(spark, root).select(*PARTY_KEYS, "party_name", "segment")
    return mg.merge_update(target, source, PARTY_KEYS)


def merge_schema_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Merge line changes carrying the newly added ``discount_pct`` into a replica built without it."""
    cut = utc(2026, 3, 1)
    lines = line_feed(spark, root)
    target = replicate(committed_before(lines, cut), LINE_KEYS, SOFT_DELETE,
                       settle_ties=SETTLE_LINE_TIES).drop("discount_pct")
    merged = apply_changes(target, committed_from(lines, cut), LINE_KEYS, SOFT_DELETE, settle_ties=SETTLE_LINE_TIES)
    return merged.select(*LINE_COLUMNS, OPERATION)


_APRIL = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
_TARGET_SQL = LIVE_INVOICE_REPLICA_SQL.replace(
    "FROM invoice_changes WHERE", f"FROM invoice_changes WHERE _commit_timestamp < {_APRIL} AND")
_SOURCE_SQL = f"""
SELECT *, {INVOICE_DELETES_SQL} AS deleting FROM (
  SELECT * FROM invoice_changes
  WHERE _commit_timestamp >= {_APRIL} AND _change_type IN ('insert', 'update_postimage', 'delete')
  QUALIFY row_number() OVER (PARTITION BY source_schema, invoice_id
                             ORDER BY _commit_version DESC, (_change_type = 'delete'), _change_type DESC) = 1)
"""
_COLS = ", ".join(INVOICE_COLUMNS)
_T_COLS = ", ".join(f"t.{c}" for c in INVOICE_COLUMNS)
_S_COLS = ", ".join(f"s.{c}" for c in INVOICE_COLUMNS)
_MERGE_FRAME = f"WITH t AS ({_TARGET_SQL}), s AS ({_SOURCE_SQL})"

# Target rows without a deleting source row.
MERGE_DELETE_SQL = f"""{_MERGE_FRAME}
SELECT {_T_COLS} FROM t LEFT JOIN s USING (source_schema, invoice_id) WHERE s.deleting IS NOT TRUE
"""
# Matched: deleting source removes, others overwrite; unmatched source ignored.
MERGE_DELETE_UPDATE_SQL = f"""{_MERGE_FRAME}
SELECT t.source_schema, t.invoice_id,
       {", ".join(f"CASE WHEN s.invoice_id IS NULL THEN t.{c} ELSE s.{c} END AS {c}" for c in INVOICE_COLUMNS[2:])}
FROM t LEFT JOIN s USING (source_schema, invoice_id) WHERE s.deleting IS NOT TRUE
"""
# Update or insert from non-deleting source rows.
MERGE_UPSERT_SQL = f"""{_MERGE_FRAME}
SELECT {_T_COLS} FROM t ANTI JOIN (SELECT * FROM s WHERE NOT deleting) s USING (source_schema, invoice_id)
UNION ALL
SELECT {_S_COLS} FROM s WHERE NOT deleting
"""
# Delete, update when the source is not older in business time, insert.
MERGE_ALL_CLAUSES_SQL = f"""{_MERGE_FRAME}
SELECT {_T_COLS} FROM t ANTI JOIN s USING (source_schema, invoice_id)
UNION ALL
SELECT t.source_schema, t.invoice_id,
       {", ".join(f"CASE WHEN s.updated_at >= t.updated_at THEN s.{c} ELSE t.{c} END" for c in INVOICE_COLUMNS[2:])}
FROM t JOIN s USING (source_schema, invoice_id) WHERE NOT s.deleting
UNION ALL
SELECT {_S_COLS} FROM s ANTI JOIN t USING (source_schema, invoice_id) WHERE NOT s.deleting
"""
# Follow the raw snapshot: matched and live updates, matched and deleted stays, unmatched live inserts,
# target keys absent from the raw table go.
MERGE_FULL_SYNC_SQL = f"""
WITH t AS ({LIVE_INVOICE_REPLICA_SQL}),
s AS (SELECT DISTINCT *, coalesce(_fivetran_deleted <> 0, false) AS deleting FROM invoice_raw)
SELECT {", ".join(f"CASE WHEN s.deleting THEN t.{c} ELSE s.{c} END AS {c}" for c in INVOICE_COLUMNS)}
FROM t JOIN s USING (source_schema, invoice_id)
UNION ALL
SELECT {_S_COLS} FROM s ANTI JOIN t USING (source_schema, invoice_id) WHERE NOT s.deleting
"""


def party_replica_sql(before: str | None = None) -> str:
    """SQL of the live party replica, optionally of commits before a moment."""
    cut = f"_commit_timestamp < TIMESTAMPTZ '{before}' AND " if before else ""
    return f"""
SELECT * FROM (
  SELECT * FROM party_changes WHERE {cut}_change_type IN ('insert', 'update_postimage', 'delete')
  QUALIFY row_number() OVER (PARTITION BY source_schema, party_id
                             ORDER BY _commit_version DESC, (_change_type = 'delete'), _change_type DESC) = 1)
WHERE NOT (_change_type = 'delete' OR coalesce(_fivetran_deleted, false))
"""


# Invoices live before April with the party of then; matched parties of now overwrite name and segment.
MERGE_UPDATE_SQL = f"""
WITH inv AS ({_TARGET_SQL}), op AS ({party_replica_sql("2026-04-01 00:00:00+00")}), np AS ({party_replica_sql()})
SELECT {", ".join(f"i.{c}" for c in INVOICE_COLUMNS)},
       CASE WHEN np.party_id IS NULL THEN op.party_name ELSE np.party_name END AS party_name,
       CASE WHEN np.party_id IS NULL THEN op.segment ELSE np.segment END AS segment
FROM inv i
LEFT JOIN op ON op.source_schema = i.source_schema AND op.party_id = i.party_id
LEFT JOIN np ON np.source_schema = i.source_schema AND np.party_id = i.party_id
"""

_LINE_LATEST = """
  SELECT *, (_change_type = 'delete' OR coalesce(_fivetran_deleted, false)) AS deleting FROM line_changes
  WHERE line_no IS NOT NULL AND {cut} AND _change_type IN ('insert', 'update_postimage', 'delete')
  QUALIFY row_number() OVER (PARTITION BY source_schema, invoice_id, line_no
                             ORDER BY _commit_version DESC, (_change_type = 'delete'), _change_type DESC, _fivetran_synced DESC NULLS LAST, invoice_id DESC NULLS LAST, line_no DESC NULLS LAST, sku DESC NULLS LAST, description DESC NULLS LAST, qty DESC NULLS LAST, unit_price DESC NULLS LAST, discount_pct DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST, _commit_timestamp DESC NULLS LAST) = 1
"""
_MARCH = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
# Line replica of commits before March without discount_pct, then the later changes applied.
MERGE_SCHEMA_EVOLUTION_SQL = f"""
WITH t AS (SELECT * FROM ({_LINE_LATEST.format(cut=f"_commit_timestamp < {_MARCH}")}) WHERE NOT deleting),
s AS ({_LINE_LATEST.format(cut=f"_commit_timestamp >= {_MARCH}")})
SELECT t.source_schema, t.invoice_id, t.line_no, t.sku, t.description, t.qty, t.unit_price,
       CAST(NULL AS DOUBLE) AS discount_pct, CASE t._change_type WHEN 'insert' THEN 'I' ELSE 'U' END AS _operation
FROM t ANTI JOIN s USING (source_schema, invoice_id, line_no)
UNION ALL
SELECT source_schema, invoice_id, line_no, sku, description, qty, unit_price, discount_pct,
       CASE _change_type WHEN 'insert' THEN 'I' ELSE 'U' END
FROM s WHERE NOT deleting
"""
