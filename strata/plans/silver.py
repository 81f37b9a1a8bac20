"""Silver jobs over invoices and their lines: staged enrichment, drains, cascades and entity streams.

The line stage holds, per line key, the latest line change with ``_operation`` ('delete' when it deletes,
else its change type). A line joins its invoice in the live invoice replica; found lines land in the silver
line table with the invoice's party and status, the rest wait.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.flags import COMMIT_TIMESTAMP, COMMIT_VERSION, OPERATION, SOFT_DELETE
from strata.operators import enrich as en
from strata.operators.replicate import apply_changes
from strata.plans.billing import (
    INVOICE_COLUMNS,
    INVOICE_KEYS,
    LINE_COLUMNS,
    LINE_KEYS,
    PARTY_KEYS,
    SETTLE_LINE_TIES,
    feed,
    has_key,
    invoice_replica,
    line_feed,
    month_batch,
    party_replica,
    utc,
)
from strata.plans.bronze import LIVE_INVOICE_REPLICA_SQL
from strata.plans.merges import party_replica_sql
from strata.session import run_folder
from strata.sources.tables import table_path
from strata.streaming.silver import SilverSpec, silver_stream
from strata.streaming.sink import BASE_VERSION, VersionedTable, materialize
from strata.streaming.streams import image_stage_stream

PARENT = ["source_schema", "invoice_id"]
LANDED_COLUMNS = LINE_COLUMNS + ["party_id", "invoice_status"]
PARTNER_COLUMNS = {"party_id": "party_id", "invoice_status": "status"}


def line_stage(spark: SparkSession, root: str, keep_version: bool = False) -> DataFrame:
    """The line stage filled from the whole line feed."""
    return en.stage_changes(line_feed(spark, root), LINE_KEYS, SOFT_DELETE, keep_version, SETTLE_LINE_TIES)


def _flagged(spark: SparkSession, root: str, known: bool = False, inner: bool = False) -> DataFrame:
    stage = line_stage(spark, root)
    partner = invoice_replica(spark, root)
    seen = feed(spark, root, "invoice_changes") if known else None
    return en.flag_partners(stage, partner, PARENT, PARTNER_COLUMNS, known=seen, inner=inner)


def _empty_landed(flagged: DataFrame) -> DataFrame:
    return flagged.select(*LANDED_COLUMNS).limit(0)


def enrich_with_retry_run(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """One enrich-with-retry run: target and stage both follow from one materialized join; the target is
    written before the stage is drained."""
    flagged = materialize(_flagged(spark, root), f"{folder}/joined")
    target = materialize(en.land(_empty_landed(flagged), flagged, LINE_KEYS, LANDED_COLUMNS), f"{folder}/target")
    return target, _pending(flagged, f"{folder}/stage")


def _pending(flagged: DataFrame, path: str) -> DataFrame:
    """Write the stage as it is after a drain: the rows whose flag, taken at the join, keeps them waiting."""
    return materialize(en.consumed_complement(flagged).drop(en.FLAG, *PARTNER_COLUMNS), path)


def enrich_with_retry(spark: SparkSession, root: str) -> DataFrame:
    """Lines joined to live invoices land in the silver line table; the others stay pending."""
    target, _ = enrich_with_retry_run(spark, root, run_folder(spark, "enrich_with_retry"))
    return target


def stage_pending(spark: SparkSession, root: str) -> DataFrame:
    """Line stage rows left after one enrich-with-retry run: lines whose invoice is not live yet."""
    _, stage = enrich_with_retry_run(spark, root, run_folder(spark, "stage_pending"))
    return stage.select(*LINE_COLUMNS, OPERATION)


def drain_stage(spark: SparkSession, root: str) -> DataFrame:
    """The stage after draining consumed rows, with each row's flag (true live, false known but gone,
    NULL never seen)."""
    flagged = _flagged(spark, root, known=True)
    return en.consumed_complement(flagged).select(*LINE_COLUMNS, OPERATION, en.FLAG)


def stage_pending_ops(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stage keys and operations a drain will remove after the join."""
    return en.consumed(_flagged(spark, root, known=True)).select(*LINE_KEYS, OPERATION).distinct()


def enrich_and_drain(spark: SparkSession, root: str) -> DataFrame:
    """Join pending lines to live invoices, land those that have one, and drain them; returns the stage rows left
    (lines whose invoice is not live, deleting or not)."""
    folder = run_folder(spark, "enrich_and_drain")
    flagged = materialize(_flagged(spark, root), f"{folder}/joined")
    found = flagged.where(en.FLAG)
    materialize(en.land(_empty_landed(found), found, LINE_KEYS, LANDED_COLUMNS), f"{folder}/target")
    return materialize(flagged.where(~F.col(en.FLAG)).select(*LINE_COLUMNS, OPERATION), f"{folder}/stage")


def dependent_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Stream the invoice changes since April into the silver invoices by delete-update merges; each micro-batch also
    drops its invoices from the line stage. Returns the stage rows left."""
    folder, cut = run_folder(spark, "dependent_cascade"), utc(2026, 4, 1)
    source = feed(spark, root, "invoice_changes")
    VersionedTable(spark, f"{folder}/invoices").write(
        invoice_replica(spark, root, before=cut).select(*INVOICE_COLUMNS), BASE_VERSION)
    stage = VersionedTable(spark, f"{folder}/lines")
    stage.write(line_stage(spark, root), BASE_VERSION)
    spec = SilverSpec(keys=INVOICE_KEYS, columns=_ddl(source, INVOICE_COLUMNS), merge_type="delete_update",
                      stream_filter=F.col(COMMIT_TIMESTAMP) >= cut)
    silver_stream(spark, table_path(root, "invoice_changes"), source.schema, spec, f"{folder}/invoices",
                  f"{folder}/checkpoint", stages={stage.root: PARENT})
    return stage.read().select(*LINE_COLUMNS, OPERATION)


def _ddl(table: DataFrame, columns: Sequence[str]) -> str:
    return ", ".join(f"{c} {table.schema[c].dataType.simpleString()}" for c in columns)


def postimage_stage(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Each line key's latest image, upserted into the post-image stage by a stream (deletes kept as stage rows).

    ``state`` names the folder of stage and progress, which later runs share.
    """
    folder = state or run_folder(spark, "postimage_stage")
    source = feed(spark, root, "line_changes")
    stage, _ = image_stage_stream(spark, table_path(root, "line_changes"), source.schema, LINE_KEYS, f"{folder}/stages",
                                  f"{folder}/checkpoint", where=has_key(LINE_KEYS), settle_ties=SETTLE_LINE_TIES)
    rows = stage.read()
    return (line_stage(spark, root, keep_version=True) if rows is None else rows).select(*LINE_COLUMNS, OPERATION, COMMIT_VERSION)


def enriched_invoice_spec(source: DataFrame, party: DataFrame) -> SilverSpec:
    """Silver invoices with their live party's name and segment, joined inside each micro-batch."""
    attributes = party.select(*PARTY_KEYS, "party_name", "segment")
    return SilverSpec(keys=INVOICE_KEYS, columns=f"{_ddl(source, INVOICE_COLUMNS)}, {_ddl(party, ['party_name', 'segment'])}",
                      merge_type="delete_update_insert", join=lambda changes: changes.join(attributes, PARTY_KEYS, "left"))


def enrich_batch(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream invoice changes into a silver table, enriched per micro-batch with the live party's name and segment.

    ``state`` names the folder of table and progress, which later runs share.
    """
    folder = state or run_folder(spark, "enrich_batch")
    source = feed(spark, root, "invoice_changes")
    party = materialize(party_replica(spark, root), f"{folder}/party")
    spec = enriched_invoice_spec(source, party)
    rows = silver_stream(spark, table_path(root, "invoice_changes"), source.schema, spec, f"{folder}/invoices",
                         f"{folder}/checkpoint").read()
    return spark.createDataFrame([], spec.columns) if rows is None else rows


PARTY_SILVER_COLUMNS = ("source_schema string, party_id bigint, party_name string, tax_code string, segment string, city string, "
                        "country_code string, email string, credit_limit decimal(18,2), _operation string, _commit_version bigint")


def silver_party_entity(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The silver party entity: one row per party ever seen, names and segments trimmed and lower-cased.

    Deleted parties stay, with the operation 'delete'. A change only replaces an older one, so batches may arrive in any
    order. ``state`` names the folder of table and progress, which later runs share; invoice enrichment can join the table.
    """
    folder = state or run_folder(spark, "silver_party_entity")
    newer = f"s.{COMMIT_VERSION} >= t.{COMMIT_VERSION}"
    clean = {c: F.lower(F.trim(c)) for c in ("party_name", "segment")}
    spec = SilverSpec(keys=PARTY_KEYS, columns=PARTY_SILVER_COLUMNS, merge_type="update_insert",
                      mapping=clean | {OPERATION: "__operation"}, update_condition=newer, insert_condition=None)
    rows = silver_stream(spark, table_path(root, "party_changes"), feed(spark, root, "party_changes").schema, spec,
                         f"{folder}/parties", f"{folder}/checkpoint").read()
    return spark.createDataFrame([], spec.columns) if rows is None else rows


def pending_until_joined(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-month line enrichment: each month applies its invoice changes, upserts its line changes into
    the stage, then lands every staged line whose invoice is live and drains it. Lines waiting for their
    invoice land in the month it arrives."""
    folder = run_folder(spark, "pending_until_joined")
    invoices = feed(spark, root, "invoice_changes")
    lines = line_feed(spark, root)
    replica = stage = target = None
    for m in range(1, 7):
        in_month = month_batch() == m
        replica = materialize(apply_changes(replica, invoices.where(in_month), INVOICE_KEYS, SOFT_DELETE),
                              f"{folder}/replica/{m}")
        rows = en.stage_changes(lines.where(in_month), LINE_KEYS, SOFT_DELETE, settle_ties=SETTLE_LINE_TIES)
        stage = materialize(en.upsert_stage(stage, rows, LINE_KEYS), f"{folder}/stage_in/{m}")
        flagged = materialize(en.flag_partners(stage, replica, PARENT, PARTNER_COLUMNS), f"{folder}/joined/{m}")
        base = _empty_landed(flagged) if target is None else target
        target = materialize(en.land(base, flagged, LINE_KEYS, LANDED_COLUMNS), f"{folder}/target/{m}")
        stage = _pending(flagged, f"{folder}/stage/{m}")
    return target


INVOICE_SILVER_COLUMNS = ("source_schema string, invoice_id bigint, party_id bigint, status string, "
                          "currency string, amount decimal(18,2), due_date date, _commit_version bigint")
INVOICE_SILVER_MAPPING = {"status": "lower(trim(status))", "currency": "upper(trim(currency))"}


def invoice_silver_spec(merge_type: str = "delete_update_insert", stream_filter=None) -> SilverSpec:
    """The silver invoice entity: declared columns and mapping, merge type and optional row filter."""
    return SilverSpec(keys=INVOICE_KEYS, columns=INVOICE_SILVER_COLUMNS, merge_type=merge_type,
                      mapping=INVOICE_SILVER_MAPPING, stream_filter=stream_filter)


def _run_invoice_silver(spark: SparkSession, root: str, spec: SilverSpec, job: str) -> DataFrame:
    folder = run_folder(spark, job)
    schema = spark.read.parquet(table_path(root, "invoice_changes")).schema
    table = silver_stream(spark, table_path(root, "invoice_changes"), schema, spec, f"{folder}/target",
                          f"{folder}/checkpoint", query_name=job)
    out = table.read()
    return out if out is not None else spark.createDataFrame([], spec.columns)


def silver_stream_job(spark: SparkSession, root: str, merge_type: str = "delete_update_insert") -> DataFrame:
    """Stream the invoice feed into the silver invoice entity with a declared mapping and merge type."""
    return _run_invoice_silver(spark, root, invoice_silver_spec(merge_type), "silver_stream")


# The caller's row filter for the filtered silver stream: status present and not a draft (case-sensitive).
NOT_DRAFT = "status IS NOT NULL AND status <> 'draft'"


def filtered_silver_stream(spark: SparkSession, root: str) -> DataFrame:
    """The silver invoice stream with a row filter applied before deduplication."""
    return _run_invoice_silver(spark, root, invoice_silver_spec(stream_filter=NOT_DRAFT), "filtered_silver_stream")



# The line stage: per line key the latest change, with the silver operation.
LINE_STAGE_SQL = """
SELECT source_schema, invoice_id, line_no, sku, description, qty, unit_price, discount_pct,
       CASE WHEN _change_type = 'delete' OR coalesce(_fivetran_deleted, false) THEN 'delete' ELSE _change_type END
         AS _operation,
       _commit_version
FROM line_changes
WHERE line_no IS NOT NULL AND source_schema IS NOT NULL AND invoice_id IS NOT NULL
  AND _change_type IN ('insert', 'update_postimage', 'delete')
QUALIFY row_number() OVER (PARTITION BY source_schema, invoice_id, line_no
                           ORDER BY _commit_version DESC, (_change_type = 'delete'), _change_type DESC, _fivetran_synced DESC NULLS LAST, invoice_id DESC NULLS LAST, line_no DESC NULLS LAST, sku DESC NULLS LAST, description DESC NULLS LAST, qty DESC NULLS LAST, unit_price DESC NULLS LAST, discount_pct DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST, _commit_timestamp DESC NULLS LAST) = 1
"""
_LINE_COLS = "source_schema, invoice_id, line_no, sku, description, qty, unit_price, discount_pct"
_L_COLS = ", ".join(f"l.{c.strip()}" for c in _LINE_COLS.split(","))


def _with_live_invoices(body: str) -> str:
    return f"""
WITH stage AS ({LINE_STAGE_SQL}), inv AS ({LIVE_INVOICE_REPLICA_SQL}),
seen AS (SELECT DISTINCT source_schema, invoice_id FROM invoice_changes),
flagged AS (
  SELECT l.*, CASE WHEN i.invoice_id IS NOT NULL THEN true WHEN s.invoice_id IS NOT NULL THEN false END AS flag,
         i.party_id AS party_id_, i.status AS invoice_status
  FROM stage l
  LEFT JOIN inv i ON i.source_schema = l.source_schema AND i.invoice_id = l.invoice_id
  LEFT JOIN seen s ON s.source_schema = l.source_schema AND s.invoice_id = l.invoice_id)
{body}
"""


POSTIMAGE_STAGE_SQL = f"SELECT {_LINE_COLS}, _operation, _commit_version FROM ({LINE_STAGE_SQL})"
ENRICH_WITH_RETRY_SQL = _with_live_invoices(f"""
SELECT {_L_COLS}, l.party_id_ AS party_id, l.invoice_status FROM flagged l
WHERE l.flag IS TRUE AND l._operation <> 'delete'
""")
STAGE_PENDING_SQL = _with_live_invoices(f"""
SELECT {_L_COLS}, l._operation FROM flagged l WHERE l.flag IS NOT TRUE AND l._operation <> 'delete'
""")
DRAIN_STAGE_SQL = _with_live_invoices(f"""
SELECT {_L_COLS}, l._operation, l.flag FROM flagged l
WHERE NOT coalesce(l.flag OR (NOT l.flag AND l._operation = 'delete'), false)
""")
STAGE_PENDING_OPS_SQL = _with_live_invoices("""
SELECT DISTINCT source_schema, invoice_id, line_no, _operation FROM flagged
WHERE flag OR (NOT flag AND _operation = 'delete')
""")
ENRICH_AND_DRAIN_SQL = _with_live_invoices(f"""
SELECT {_L_COLS}, l._operation FROM flagged l WHERE l.flag IS NOT TRUE
""")
DEPENDENT_CASCADE_SQL = f"""
WITH stage AS ({LINE_STAGE_SQL})
SELECT {_LINE_COLS}, _operation FROM stage l
WHERE NOT EXISTS (SELECT 1 FROM invoice_changes c
                  WHERE c.source_schema = l.source_schema AND c.invoice_id = l.invoice_id
                    AND c._commit_timestamp >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
                    AND c._change_type IN ('insert', 'update_postimage', 'delete'))
"""


def _silver_sql(row_filter: str) -> str:
    return f"""
SELECT source_schema, invoice_id, party_id, lower(trim(status)) AS status, upper(trim(currency)) AS currency, amount,
       due_date, _commit_version
FROM invoice_changes
WHERE _change_type IN ('insert', 'update_postimage', 'delete') AND {row_filter}
QUALIFY row_number() OVER (PARTITION BY source_schema, invoice_id
                           ORDER BY _commit_version DESC, (_change_type = 'delete'), _change_type DESC) = 1
    AND NOT (_change_type = 'delete' OR coalesce(_fivetran_deleted <> 0, false))
"""


SILVER_STREAM_SQL = _silver_sql("true")
FILTERED_SILVER_STREAM_SQL = _silver_sql("status IS NOT NULL AND status <> 'draft'")


def _enrich_batch_sql() -> str:
    cols = ", ".join(f"i.{c}" for c in INVOICE_COLUMNS)
    return f"""
WITH i AS ({LIVE_INVOICE_REPLICA_SQL}), p AS ({party_replica_sql()})
SELECT {cols}, p.party_name, p.segment
FROM i LEFT JOIN p ON p.source_schema = i.source_schema AND p.party_id = i.party_id
"""


ENRICH_BATCH_SQL = _enrich_batch_sql()
SILVER_PARTY_ENTITY_SQL = """
SELECT source_schema, party_id, lower(trim(party_name)) AS party_name, tax_code, lower(trim(segment)) AS segment, city,
       country_code, email, credit_limit,
       CASE WHEN _change_type = 'delete' OR coalesce(_fivetran_deleted, false) THEN 'delete' ELSE _change_type END
         AS _operation, _commit_version
FROM party_changes WHERE _change_type IN ('insert', 'update_postimage', 'delete')
QUALIFY row_number() OVER (PARTITION BY source_schema, party_id
                           ORDER BY _commit_version DESC, (_change_type = 'delete'), _change_type DESC) = 1
"""
