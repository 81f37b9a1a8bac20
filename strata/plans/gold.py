"""Gold jobs: type-2 histories of invoices and parties, maintained in one pass, batch by batch, with batches arriving out
of order or across a reload, and facts joined to the party version of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.flags import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DELETE, SOFT_DELETE, deleting
from strata.operators.asof import valid_versions
from strata.operators.changes import latest_change
from strata.operators.history import (
    END_AT,
    SK,
    START_AT,
    START_VERSION,
    build_versions,
    carry_surrogates,
    number_versions,
    scd2,
)
from strata.operators.replicate import replicate
from strata.plans.billing import (
    INVOICE_COLUMNS,
    INVOICE_KEYS,
    INVOICE_PAYLOAD,
    LINE_KEYS,
    PARTY_KEYS,
    SETTLE_LINE_TIES,
    feed,
    line_feed,
    month_batch,
    utc_date,
)
from strata.plans.bronze import BEFORE_RELOAD_REPLICA_SQL, RELOADED_AT, REPLICATE_COMPOSITE_KEY_SQL, diff_sql
from strata.session import run_folder
from strata.sources.feeds import from_version
from strata.sources.tables import read_table, table_path
from strata.streaming import recovery
from strata.streaming.history import HistoryTable
from strata.streaming.sink import HighWaterMark, VersionedTable

HISTORY_TAIL = ["_fivetran_synced", "_fivetran_deleted", START_AT, END_AT, START_VERSION]
INVOICE_HISTORY_COLUMNS = [SK] + INVOICE_COLUMNS + HISTORY_TAIL
PARTY_DIMENSION_COLUMNS = [SK, "source_schema", "party_id", "party_name", "tax_code", "segment", "city",
                           "country_code", "email", "credit_limit"] + HISTORY_TAIL


def invoice_deletes():
    """Invoice changes that close a version without opening one: hard deletes and set soft-delete flags."""
    return deleting(SOFT_DELETE)


def party_deletes():
    """In the party dimension only hard deletes close a version; the soft-delete flag is an ordinary value."""
    return F.col(CHANGE_TYPE) == F.lit(DELETE)


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Full type-2 history of every invoice."""
    return scd2(feed(spark, root, "invoice_changes"), INVOICE_KEYS, invoice_deletes()).select(
        *INVOICE_HISTORY_COLUMNS)


def gold_party_dimension(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The gold type-2 party dimension from the party feed starting at version 1.

    ``state`` names the folder of the stored dimension. A run opens it, keeps the ``sk`` of every version it holds, and
    writes the next state beside it. Without ``state`` the run starts a new one.
    """
    return _party_dimension(from_version(feed(spark, root, "party_changes"), 1), state or run_folder(spark, "gold_party_dimension"))


def _party_dimension(changes: DataFrame, folder: str) -> DataFrame:
    spark = changes.sparkSession
    table, marks = VersionedTable(spark, f"{folder}/dimension"), HighWaterMark(spark, f"{folder}/issued")
    versions = build_versions(changes, PARTY_KEYS, party_deletes())
    dimension, issued = carry_surrogates(versions, table.read(), PARTY_KEYS, marks.read())
    run = table.next_version()
    marks.write(issued, run)
    return table.write(dimension.select(*PARTY_DIMENSION_COLUMNS), run)


def incremental_history(spark: SparkSession, batches: list[DataFrame], keys: list[str], deletes,
                        folder: str) -> DataFrame:
    """Fold batches into a stored history one at a time; each rewrites only the key buckets it touches."""
    history = HistoryTable(spark, folder, keys, deletes)
    for i, batch in enumerate(batches):
        history.apply(batch, i)
    return history.read()


def scd2_incremental(spark: SparkSession, root: str, n_batches: int = 5) -> DataFrame:
    """The invoice history maintained in batches of rising version ranges."""
    changes = feed(spark, root, "invoice_changes")
    lo, hi = changes.agg(F.min(COMMIT_VERSION), F.max(COMMIT_VERSION)).first()
    step = (hi - lo) // n_batches + 1
    bounds = [lo + i * step for i in range(n_batches)] + [hi + 1]
    batches = [changes.where((F.col(COMMIT_VERSION) >= a) & (F.col(COMMIT_VERSION) < b))
               for a, b in zip(bounds, bounds[1:])]
    history = incremental_history(spark, batches, INVOICE_KEYS, invoice_deletes(),
                                  run_folder(spark, "scd2_incremental"))
    return history.select(*INVOICE_HISTORY_COLUMNS)


# Month order in which the late-arrival history receives its batches.
LATE_MONTH_ORDER = (6, 1, 5, 2, 4, 3)


def scd2_late_changes(spark: SparkSession, root: str) -> DataFrame:
    """The invoice history when monthly batches arrive out of order; late changes still land in place.
    Commits dated just before January belong to the January batch, and any after June to June."""
    changes = feed(spark, root, "invoice_changes")
    batches = [changes.where(month_batch() == m) for m in LATE_MONTH_ORDER]
    history = incremental_history(spark, batches, INVOICE_KEYS, invoice_deletes(),
                                  run_folder(spark, "scd2_late_changes"))
    return history.select(*INVOICE_HISTORY_COLUMNS)


def scd2_point_in_time_join(spark: SparkSession, root: str) -> DataFrame:
    """Each live invoice with the party version valid when the invoice last changed."""
    out = _invoices_with_party_version(spark, root, [], ["party_name", "segment"])
    return out.select(*INVOICE_KEYS, "party_id", "invoice_commit_at", "party_name", "segment", "party_version")


def _invoices_with_party_version(spark: SparkSession, root: str, invoice_columns: list, party_columns: list[str]) -> DataFrame:
    invoices = latest_change(feed(spark, root, "invoice_changes"), INVOICE_KEYS)
    live = invoices.where(~deleting(SOFT_DELETE)).select(
        *INVOICE_KEYS, "party_id", F.col(COMMIT_TIMESTAMP).alias("invoice_commit_at"), *invoice_columns)
    return valid_versions(live, INVOICE_KEYS, PARTY_KEYS, "invoice_commit_at", feed(spark, root, "party_changes"), party_deletes(),
                          columns=party_columns).withColumnRenamed(START_VERSION, "party_version")


def gold_billing_star(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The billing star: a fact for each live line of a live invoice, linked to the party version of the invoice's time.

    The party dimension and the facts are stored in the folder ``state``. A later run finds them there, and every party
    version keeps its ``party_sk``. Without ``state`` the run starts a new star.
    """
    folder = state or run_folder(spark, "gold_billing_star")
    dimension = _party_dimension(feed(spark, root, "party_changes"), folder).select(
        *PARTY_KEYS, F.col(START_VERSION).alias("party_version"), F.col(SK).alias("party_sk"))
    invoices = _invoices_with_party_version(spark, root, [
        utc_date(F.col("issued_at")).alias("issue_date"), F.upper(F.trim("currency")).alias("currency")], [])
    invoices = invoices.join(dimension, [*PARTY_KEYS, "party_version"], "left")
    lines = replicate(line_feed(spark, root), LINE_KEYS, SOFT_DELETE, settle_ties=SETTLE_LINE_TIES)
    gross = (F.col("qty") * F.col("unit_price")).cast("decimal(23,4)")
    net = gross.cast("double") * (1 - F.coalesce("discount_pct", F.lit(0.0)) / 100)
    facts = lines.join(invoices, INVOICE_KEYS).select(
        *LINE_KEYS, "party_id", "party_sk", "party_version", "issue_date", "currency", "qty", gross.alias("gross_amount"),
        net.alias("net_amount"))
    table = VersionedTable(spark, f"{folder}/facts")
    return table.write(facts, table.next_version())


def history_through_reload(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The invoice history carried across the reload of its source: only what the reload really changed opens or ends
    versions then, and every version keeps its ``sk``. A later run with the same ``state`` folder takes up new changes."""
    history = recovery.history_through_reload(
        spark, table_path(root, "invoice_changes"), feed(spark, root, "invoice_changes").schema, INVOICE_KEYS, INVOICE_PAYLOAD,
        invoice_deletes(), read_table(spark, root, "invoice_raw"), RELOADED_AT,
        state or run_folder(spark, "history_through_reload"), "source_schema")
    return number_versions(history.read(), INVOICE_KEYS, "version_no").select(
        SK, *INVOICE_KEYS, "version_no", *INVOICE_PAYLOAD, START_AT, END_AT)


def _history_sql(table: str, keys: str, payload: str, deletes: str, where: str = "") -> str:
    return f"""
WITH r AS (
  SELECT DISTINCT ON ({keys}, _commit_version, d) * FROM (
    SELECT *, {deletes} AS d FROM {table}
    WHERE {where}_change_type IN ('insert', 'update_postimage', 'delete'))),
s AS (SELECT *, lead(_commit_timestamp) OVER (PARTITION BY {keys}
                                              ORDER BY _commit_version, CASE WHEN d THEN 0 ELSE 1 END) AS e FROM r)
SELECT {keys}, {payload}, _fivetran_synced, _fivetran_deleted,
       _commit_timestamp AS __START_AT, e AS __END_AT, _commit_version AS __START_VERSION
FROM s WHERE NOT d
"""


# The invoice history without surrogate keys (their values are free): one row per opened version.
INVOICE_HISTORY_SQL = _history_sql(
    "invoice_changes", "source_schema, invoice_id",
    "party_id, status, currency, amount, issued_at, due_date, notes, updated_at",
    "(_change_type = 'delete' OR coalesce(_fivetran_deleted <> 0, false))")
# The party dimension from version 1 without surrogate keys; only hard deletes close without opening.
PARTY_DIMENSION_SQL = _history_sql(
    "party_changes", "source_schema, party_id",
    "party_name, tax_code, segment, city, country_code, email, credit_limit",
    "(_change_type = 'delete')", where="_commit_version >= 1 AND ")
# Each live invoice with the party version valid at its last commit (highest start version if several).
POINT_IN_TIME_JOIN_SQL = f"""
WITH v AS ({_history_sql("party_changes", "source_schema, party_id",
                          "party_name, tax_code, segment, city, country_code, email, credit_limit",
                          "(_change_type = 'delete')")}),
inv AS (
  SELECT source_schema, invoice_id, party_id, _commit_timestamp AS invoice_commit_at FROM invoice_changes
  WHERE _change_type IN ('insert', 'update_postimage', 'delete')
  QUALIFY row_number() OVER (PARTITION BY source_schema, invoice_id
                             ORDER BY _commit_version DESC, (_change_type = 'delete'), _change_type DESC) = 1
      AND NOT (_change_type = 'delete' OR coalesce(_fivetran_deleted <> 0, false)))
SELECT i.source_schema, i.invoice_id, i.party_id, i.invoice_commit_at, v.party_name, v.segment,
       v.__START_VERSION AS party_version
FROM inv i LEFT JOIN v ON v.source_schema = i.source_schema AND v.party_id = i.party_id
     AND v.__START_AT <= i.invoice_commit_at AND (v.__END_AT IS NULL OR i.invoice_commit_at < v.__END_AT)
QUALIFY row_number() OVER (PARTITION BY i.source_schema, i.invoice_id ORDER BY v.__START_VERSION DESC NULLS LAST) = 1
"""
# One fact per live line of a live invoice, without the surrogate (its value is free).
BILLING_STAR_SQL = f"""
WITH inv AS (SELECT source_schema, invoice_id, issued_at, currency FROM invoice_changes
             WHERE _change_type IN ('insert', 'update_postimage', 'delete')
             QUALIFY row_number() OVER (PARTITION BY source_schema, invoice_id
                                        ORDER BY _commit_version DESC, (_change_type = 'delete'), _change_type DESC) = 1)
SELECT l.source_schema, l.invoice_id, l.line_no, p.party_id, p.party_version,
       CAST(timezone('UTC', i.issued_at) AS DATE) AS issue_date, upper(trim(i.currency)) AS currency, l.qty,
       CAST(l.qty * l.unit_price AS DECIMAL(23,4)) AS gross_amount,
       CAST(l.qty * l.unit_price AS DOUBLE) * (1 - coalesce(l.discount_pct, 0) / 100) AS net_amount
FROM ({REPLICATE_COMPOSITE_KEY_SQL}) l JOIN ({POINT_IN_TIME_JOIN_SQL}) p USING (source_schema, invoice_id)
     JOIN inv i USING (source_schema, invoice_id)
"""
# The reload as one more commit: the differences between the rows then live and the snapshot, before all later changes.
_SNAPSHOT_SQL = "SELECT DISTINCT * EXCLUDE (_fivetran_synced) FROM invoice_raw WHERE coalesce(_fivetran_deleted = 0, true)"
_KNOWN_SQL = f"SELECT * FROM ({BEFORE_RELOAD_REPLICA_SQL}) WHERE source_schema IN (SELECT source_schema FROM invoice_raw)"
_THROUGH_RELOAD_SQL = f"""(
SELECT * FROM invoice_changes WHERE _commit_timestamp < TIMESTAMPTZ '2026-04-01 00:00:00+00'
UNION ALL BY NAME
SELECT *, (SELECT max(_commit_version) + 1 FROM invoice_changes) AS _commit_version,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS _commit_timestamp FROM ({diff_sql(_KNOWN_SQL, _SNAPSHOT_SQL)})
UNION ALL BY NAME
SELECT * REPLACE (_commit_version + (SELECT max(_commit_version) + 2 FROM invoice_changes) AS _commit_version)
FROM invoice_changes WHERE _commit_timestamp >= TIMESTAMPTZ '2026-04-01 00:00:00+00')"""
_INVOICE_PAYLOAD = ", ".join(INVOICE_PAYLOAD)
HISTORY_THROUGH_RELOAD_SQL = f"""
SELECT source_schema, invoice_id,
       CAST(row_number() OVER (PARTITION BY source_schema, invoice_id ORDER BY __START_VERSION) AS INTEGER) AS version_no,
       {_INVOICE_PAYLOAD}, __START_AT, __END_AT
FROM ({_history_sql(_THROUGH_RELOAD_SQL, "source_schema, invoice_id", _INVOICE_PAYLOAD,
                    "(_change_type = 'delete' OR coalesce(_fivetran_deleted <> 0, false))")})
"""
