"""Streams over feed files that arrive one after another: the replica equals the batch result after
restarts, a crash between writing a batch and recording it, and a rerun with nothing new."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators.replicate import replicate
from strata.streaming.silver import SilverSpec, silver_stream
from strata.streaming.sink import VersionedTable
from strata.streaming.streams import replicate_stream

SCHEMA = ("k int, v string, _fivetran_deleted tinyint, _change_type string, _commit_version bigint, "
          "_commit_timestamp timestamp")


def t(day):
    return dt.datetime(2026, 2, day, tzinfo=dt.timezone.utc)


BATCHES = [
    [(1, "a", 0, "insert", 1, t(1)), (2, "b", 0, "insert", 1, t(1)), (3, "c", 0, "insert", 1, t(1))],
    [(1, "a", 0, "update_preimage", 2, t(2)), (1, "a2", 0, "update_postimage", 2, t(2)), (2, "b", 0, "delete", 2, t(2))],
    [(3, "c", 0, "update_preimage", 3, t(3)), (3, "c", 1, "update_postimage", 3, t(3)), (2, "b2", None, "insert", 4, t(4))],
]


def _rows(df):
    return sorted((r.k, r.v, r._operation) for r in df.collect())


def test_replication_stream_survives_restarts_and_a_crash(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    feed_dir, target, ckpt = f"{folder}/feed", f"{folder}/target", f"{folder}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    crashed = []

    def crash_once(batch_id):
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("made up for the test: crash after the write")

    for rows in BATCHES:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(feed_dir)
        try:
            table = replicate_stream(spark, feed_dir, schema, ["k"], target, ckpt, on_batch_written=crash_once)
        except Exception:
            table = replicate_stream(spark, feed_dir, schema, ["k"], target, ckpt)
    assert crashed == [1]
    before = table.versions()
    table = replicate_stream(spark, feed_dir, schema, ["k"], target, ckpt)
    assert table.versions() == before, "a rerun with no new file writes nothing"
    everything = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    assert _rows(table.read()) == _rows(replicate(everything, ["k"]))
    assert _rows(table.read()) == [(1, "a2", "U"), (2, "b2", "I")]


def test_silver_stream_maps_and_merges(spark):
    folder = tempfile.mkdtemp(prefix="silver-test-")
    feed_dir = f"{folder}/feed"
    schema = spark.createDataFrame([], SCHEMA).schema
    spec = SilverSpec(keys=["k"], columns="k int, v string, _commit_version bigint",
                      merge_type="delete_update_insert", mapping={"v": "upper(trim(v))"})
    for rows in BATCHES:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(feed_dir)
        table = silver_stream(spark, feed_dir, schema, spec, f"{folder}/target", f"{folder}/ckpt")
    got = sorted((r.k, r.v, r._commit_version) for r in table.read().collect())
    assert got == [(1, "A2", 2), (2, "B2", 4)]


def test_unknown_merge_type_fails_before_starting(spark):
    with pytest.raises(ValueError):
        SilverSpec(keys=["k"], columns="k int", merge_type="merge")


def test_versioned_table_reads_newest_complete_version(spark):
    folder = tempfile.mkdtemp(prefix="versions-test-")
    table = VersionedTable(spark, folder)
    assert table.read() is None
    table.write(spark.range(3), 0)
    table.write(spark.range(5), 1)
    assert table.read().count() == 5
    assert table.read(before=1).count() == 3
    assert table.next_version() == 2
    assert table.read().where(F.col("id") > 10).count() == 0


def test_tenant_versions_rewrite_only_touched_tenants(spark):
    folder = tempfile.mkdtemp(prefix="tenant-stream-test-")
    schema_ddl = "t string, " + SCHEMA
    schema = spark.createDataFrame([], schema_ddl).schema
    batches = [[("A", *r) for r in BATCHES[0]] + [("B/x", *r) for r in BATCHES[0]],
               [("A", *r) for r in BATCHES[1]],
               [("B/x", *r) for r in BATCHES[2]] + [("A", 3, "c", 0, "delete", 9, t(9))]]
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, schema_ddl).write.mode("append").parquet(f"{folder}/feed")
        table = replicate_stream(spark, f"{folder}/feed", schema, ["t", "k"], f"{folder}/target", f"{folder}/ckpt",
                                 tenant_column="t")
        seen.append(table.latest_per_tenant())
    # The second batch touched tenant A only, so tenant B/x still reads its first version.
    assert seen[1] == {"A": 1, "B/x": 0}
    assert seen[2] == {"A": 2, "B/x": 2}
    everything = spark.createDataFrame([r for b in batches for r in b], schema_ddl)
    want = sorted((r.t, r.k, r.v, r._operation) for r in replicate(everything, ["t", "k"]).collect())
    got = sorted((r.t, r.k, r.v, r._operation) for r in table.read().collect())
    assert got == want


def test_silver_streams_read_a_table_stored_as_a_folder(spark, tmp_path, sf001):
    from strata.plans import silver
    feed = spark.read.parquet(f"{sf001}/invoice_changes.parquet")
    feed.repartition(3).write.parquet(str(tmp_path / "invoice_changes.parquet"))
    for job in (silver.silver_stream_job, silver.filtered_silver_stream):
        one_file, folder = job(spark, sf001), job(spark, str(tmp_path))
        assert one_file.count() == folder.count() > 0
        assert one_file.exceptAll(folder).isEmpty()
