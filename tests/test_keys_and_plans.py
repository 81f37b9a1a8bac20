"""Surrogate-key laws, distinct-key estimates within their bound, catalog resolution, and plan shapes:
no Python evaluation, no cartesian product, the latest-change limit applied before the shuffle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.operators.keys import assign_surrogate_keys
from strata.plans import bronze, gold, merges, monitor, silver


def test_surrogates_survive_reruns_and_are_never_reused(spark):
    first = spark.createDataFrame([("A", 1), ("A", 2), ("B", 1)], "t string, k int")
    m1, high = assign_surrogate_keys(first, ["t", "k"])
    second = spark.createDataFrame([("A", 1), ("B", 1), ("B", 2), ("C", 7)], "t string, k int")
    m2, high2 = assign_surrogate_keys(second, ["t", "k"], previous=m1, issued=high)
    old = {(r.t, r.k): r.sk for r in m1.collect()}
    new = {(r.t, r.k): r.sk for r in m2.collect()}
    assert all(new[k] == old[k] for k in new if k in old)
    assert all(v > high for k, v in new.items() if k not in old)
    assert len(set(new.values())) == len(new) and min(new.values()) >= 1 and high2 >= max(new.values())


def test_surrogate_job_laws(spark, sf001):
    out = bronze.surrogate_keys(spark, sf001)
    rows = out.collect()
    assert len({r.sk for r in rows}) == len(rows) == out.select("source_schema", "invoice_id").distinct().count()


def test_approx_distinct_keys_within_three_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    est = {(r.feed, r.source_schema): r.approx_keys for r in monitor.approx_distinct_keys(spark, folder).collect()}
    for name, keys in (("invoice_changes", ["invoice_id"]), ("party_changes", ["party_id"]),
                       ("line_changes", ["invoice_id", "line_no"])):
        df = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).dropna(subset=["source_schema", *keys])
        for r in df.groupBy("source_schema").agg(F.count_distinct(*keys).alias("n")).collect():
            assert abs(est[(name, r.source_schema)] - r.n) <= 0.03 * r.n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [bronze.replicate_table, bronze.latest_per_key, merges.merge_all_clauses,
                                 gold.scd2_point_in_time_join, silver.enrich_batch, monitor.tenant_change_volume])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_latest_change_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(bronze.latest_per_key(spark, sf001))
    assert "WindowGroupLimit" in plan
    df = bronze.latest_per_key(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "Partial" in formatted


def test_feed_scan_prunes_columns(spark, sf001):
    df = bronze.classify_changes(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    read_schema = [line for line in formatted.splitlines() if "ReadSchema" in line]
    assert read_schema and all("notes" not in line for line in read_schema)
