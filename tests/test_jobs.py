"""Job-level properties that have no single SQL statement: reruns, appends, layouts, entry validation and
the schema-wide integrity rows against a brute-force count."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F
from strata.operators.replicate import apply_changes, replicate
from strata.plans import audit, bronze, monitor
from strata.plans.billing import INVOICE_KEYS
from strata.sources.feeds import FeedSchemaError, snapshot_as_feed, validate_feed
from strata.sources.tables import read_table


def test_second_adoption_of_the_same_snapshot_changes_nothing(spark, sf001):
    raw = read_table(spark, sf001, "invoice_raw")
    first = replicate(snapshot_as_feed(raw), INVOICE_KEYS)
    again = apply_changes(first, snapshot_as_feed(raw), INVOICE_KEYS)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_snapshot_as_feed_keeps_every_row_and_one_clock(spark, sf001):
    df = bronze.snapshot_as_feed(spark, sf001)
    raw = read_table(spark, sf001, "invoice_raw")
    assert df.count() == raw.count()
    assert df.select("_change_type", "_commit_version", "_commit_timestamp").distinct().count() == 1
    assert df.columns == raw.columns + ["_change_type", "_commit_version", "_commit_timestamp"]


def test_audit_history_appends(spark, sf001):
    reports = read_table(spark, sf001, "integrity_reports")
    path = os.path.join(tempfile.mkdtemp(prefix="audit-test-"), "history")
    audit.append_audit_history(spark, [reports], path)
    history = audit.append_audit_history(spark, [reports], path)
    assert history.count() == 2 * reports.count()
    assert history.select("data").distinct().count() == 2
    assert history.columns == ["nome_schema", "nome_table", "qtd_raw", "qtd_bronze", "nome_catalog", "data"]


def test_key_first_layout_order(spark, sf001):
    df = bronze.key_first_layout_job(spark, sf001)
    assert df.columns[:3] == ["_source", "invoice_id", "party_id"]
    assert "_fivetran_synced" not in df.columns and "_fivetran_deleted" not in df.columns
    assert df.where(~F.col("_source").startswith("raw.erp_t")).count() == 0


def test_feed_checks_fail_before_reading(spark):
    df = spark.createDataFrame([], "k int, _change_type string, _commit_version string, _commit_timestamp timestamp")
    with pytest.raises(FeedSchemaError):
        validate_feed(df, ["k"])
    with pytest.raises(FeedSchemaError):
        validate_feed(df.drop("k"), ["k"])
    with pytest.raises(ValueError):
        monitor.check_columns(df, monitor.LINE_FEED_TYPES)


def _expected_schema_rows(folder: str) -> set[tuple]:
    """Brute force in DuckDB: per tenant table, the tenant's own dictionary key, the feed replayed with it."""
    con = duckdb.connect()
    for t in ("table_inventory", "data_dictionary", "invoice_raw", "invoice_changes", "party_changes", "line_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    processed = con.execute("""SELECT table_schema, table_name FROM table_inventory
        WHERE table_schema LIKE 'erp_t%' AND table_name NOT IN ('connector_audit', 'connector_log')""").fetchall()
    keys = {}
    for schema, table, col in con.execute("""SELECT DISTINCT schema_name, table_name, lower(column_name)
                                             FROM data_dictionary WHERE is_pk = 'PK'""").fetchall():
        keys.setdefault((schema, table), []).append(col)
    feeds = {"invoice": "invoice_changes", "party": "party_changes", "invoice_line": "line_changes"}
    out = set()
    for schema, table in processed:
        raw = None
        if table == "invoice":
            raw = con.execute(f"""SELECT count(*) FROM invoice_raw WHERE source_schema = '{schema}'
                                  AND coalesce(_fivetran_deleted = 0, true)""").fetchone()[0]
        bronze_rows = None
        if table in feeds and (schema, table) in keys:
            k = ", ".join(sorted(keys[(schema, table)]))
            not_null = " AND ".join(f"{c} IS NOT NULL" for c in sorted(keys[(schema, table)]))
            flag = "_fivetran_deleted <> 0" if table == "invoice" else "_fivetran_deleted"
            bronze_rows = con.execute(f"""SELECT count(*) FROM (
                SELECT * FROM {feeds[table]} WHERE source_schema = '{schema}' AND {not_null}
                  AND _change_type IN ('insert', 'update_postimage', 'delete')
                QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY _commit_version DESC,
                                           (_change_type = 'delete')) = 1)
                WHERE NOT (_change_type = 'delete' OR coalesce({flag}, false))""").fetchone()[0]
        diff = None if raw is None or bronze_rows is None else raw - bronze_rows
        status = "failed" if diff is None else ("ok" if diff == 0 else "mismatch")
        out.add((schema, table, raw, bronze_rows, diff, status))
    return out


def test_late_commits_with_tiny_blocks_match_sql(spark, data_dir):
    from compare import assert_same

    folder = os.path.join(data_dir, "odd")
    assert_same(monitor.late_change_report(spark, folder, block_size=3), monitor.LATE_CHANGE_REPORT_SQL, folder)


def _latest(df, keys):
    """Per key the newest non-pre-image change: highest version, an insert or post-image before a delete."""
    rows = df[df["_change_type"].isin(["insert", "update_postimage", "delete"])].copy()
    rows["__del"] = rows["_change_type"] == "delete"
    rows = rows.sort_values(["_commit_version", "__del"], ascending=[False, True], kind="stable")
    return rows.drop_duplicates(subset=keys, keep="first")


def test_pending_until_joined_against_a_month_by_month_replay(spark, sf001):
    from strata.plans import silver

    got = {(r.source_schema, r.invoice_id, r.line_no): (r.sku, r.qty, r.party_id, r.invoice_status)
           for r in silver.pending_until_joined(spark, sf001).collect()}
    inv = read_table(spark, sf001, "invoice_changes").toPandas()
    lines = read_table(spark, sf001, "line_changes").toPandas()
    lines = lines[lines["line_no"].notna()]
    for df in (inv, lines):
        ts = df["_commit_timestamp"].dt.tz_localize(None) if df["_commit_timestamp"].dt.tz is None \
            else df["_commit_timestamp"].dt.tz_convert("UTC").dt.tz_localize(None)
        df["__month"] = ((ts.dt.year - 2026) * 12 + ts.dt.month).clip(1, 6)
    replica, stage, target = {}, {}, {}
    for m in range(1, 7):
        for _, r in _latest(inv[inv["__month"] == m], ["source_schema", "invoice_id"]).iterrows():
            key = (r.source_schema, r.invoice_id)
            gone = r._change_type == "delete" or (r._fivetran_deleted == r._fivetran_deleted and r._fivetran_deleted)
            if gone:
                replica.pop(key, None)
            else:
                party = None if r.party_id != r.party_id else int(r.party_id)
                replica[key] = (party, r.status)
        for _, r in _latest(lines[lines["__month"] == m], ["source_schema", "invoice_id", "line_no"]).iterrows():
            gone = r._change_type == "delete" or r._fivetran_deleted is True
            stage[(r.source_schema, r.invoice_id, int(r.line_no))] = (r.sku, r.qty, "delete" if gone else r._change_type)
        for key, (sku, qty, op) in list(stage.items()):
            found = key[:2] in replica
            if op == "delete":
                target.pop(key, None)
            elif found:
                target[key] = (sku, qty) + replica[key[:2]]
            if found or op == "delete":
                del stage[key]
    assert got == target
