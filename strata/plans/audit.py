"""Integrity jobs: per-table reconciliation, status of recorded reconciliations, the audit history and a
key-by-key drift check between replica and raw."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import audit as au
from strata.plans.billing import INVOICE_KEYS, INVOICE_PAYLOAD, invoice_replica, live_raw, run_clock
from strata.plans.bronze import LIVE_INVOICE_REPLICA_SQL
from strata.session import run_folder
from strata.sources.tables import read_table


def reconcile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Live raw invoice rows against bronze replica rows per tenant schema."""
    everything = read_table(spark, root, "invoice_raw").select(F.col("source_schema").alias("nome_schema"))
    raw = live_raw(read_table(spark, root, "invoice_raw")).select(F.col("source_schema").alias("nome_schema"))
    bronze = invoice_replica(spark, root).select(F.col("source_schema").alias("nome_schema"))
    # a schema whose raw rows are all soft-deleted still has a row, with a count of 0
    counts = (everything.distinct().join(au.side_counts(raw, bronze, ["nome_schema"]), "nome_schema", "full_outer")
              .na.fill(0, ["qtd_raw", "qtd_bronze"]).withColumn("nome_table", F.lit("invoice")))
    return au.with_status(counts, failed_status=False).select(*au.INTEGRITY_COLUMNS)


RECONCILE_TABLES_SQL = f"""
WITH raw AS (SELECT source_schema, count(*) FILTER (WHERE coalesce(_fivetran_deleted = 0, true)) AS n FROM invoice_raw GROUP BY 1),
bronze AS (SELECT source_schema, count(*) AS n FROM ({LIVE_INVOICE_REPLICA_SQL}) GROUP BY 1)
SELECT source_schema AS nome_schema, 'invoice' AS nome_table, CAST(coalesce(raw.n, 0) AS BIGINT) AS qtd_raw,
       CAST(coalesce(bronze.n, 0) AS BIGINT) AS qtd_bronze,
       CAST(coalesce(raw.n, 0) - coalesce(bronze.n, 0) AS BIGINT) AS qtd_diff,
       CASE WHEN coalesce(raw.n, 0) = coalesce(bronze.n, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM raw FULL OUTER JOIN bronze USING (source_schema)
"""


def integrity_status(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded reconciliation classified as failed, empty, ok or mismatch."""
    return au.integrity_status(read_table(spark, root, "integrity_reports"))


INTEGRITY_STATUS_SQL = """
SELECT source_catalog, nome_schema, nome_table, qtd_raw, qtd_bronze, qtd_raw - qtd_bronze AS qtd_diff,
       CASE WHEN qtd_raw IS NULL OR qtd_bronze IS NULL THEN 'failed'
            WHEN qtd_raw = 0 AND qtd_bronze = 0 THEN 'empty'
            WHEN qtd_raw = qtd_bronze THEN 'ok' ELSE 'mismatch' END AS status
FROM (SELECT DISTINCT source_catalog, nome_schema, nome_table, qtd_raw, qtd_bronze FROM integrity_reports)
"""


def append_audit_history(spark: SparkSession, reports: Sequence[DataFrame], history_path: str) -> DataFrame:
    """Append this run's rows of all integrity tables to the audit history (never overwriting) and return the history."""
    au.audit_rows(reports, run_clock()).write.mode("append").parquet(history_path)
    return spark.read.parquet(history_path)


def audit_history(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """The audit history after appending every bronze catalog's integrity rows.

    ``history_path`` names the history that all runs share; without it this run starts a new one.
    """
    path = history_path or f"{run_folder(spark, 'audit_history')}/history"
    return append_audit_history(spark, [read_table(spark, root, "integrity_reports")], path)


def replica_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: keys only in raw, only in bronze, differing and matching, comparing every payload column."""
    raw = live_raw(read_table(spark, root, "invoice_raw"))
    return au.drift(invoice_replica(spark, root), raw, INVOICE_KEYS, INVOICE_PAYLOAD, "source_schema")


def _drift_sql() -> str:
    differs = " OR ".join(f"r.{c} IS DISTINCT FROM b.{c}" for c in INVOICE_PAYLOAD)
    return f"""
WITH r AS (SELECT * FROM invoice_raw WHERE coalesce(_fivetran_deleted = 0, true)),
b AS ({LIVE_INVOICE_REPLICA_SQL}),
j AS (SELECT coalesce(r.source_schema, b.source_schema) AS source_schema, r.invoice_id IS NOT NULL AS hr,
             b.invoice_id IS NOT NULL AS hb, ({differs}) AS diff
      FROM r FULL OUTER JOIN b ON r.source_schema = b.source_schema AND r.invoice_id = b.invoice_id)
SELECT source_schema,
       CAST(count(*) FILTER (WHERE hr AND NOT hb) AS BIGINT) AS only_raw,
       CAST(count(*) FILTER (WHERE hb AND NOT hr) AS BIGINT) AS only_bronze,
       CAST(count(*) FILTER (WHERE hr AND hb AND diff) AS BIGINT) AS differing,
       CAST(count(*) FILTER (WHERE hr AND hb AND NOT diff) AS BIGINT) AS matching
FROM j GROUP BY 1
"""


REPLICA_DRIFT_CHECK_SQL = _drift_sql()
