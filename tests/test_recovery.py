"""Recovery after a reload, the append-only stream source and the bronze surrogate rule."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators.keys import surrogate_column
from strata.sources.feeds import only_preimages, read_append_only_stream
from strata.streaming.recovery import looks_like_reload, resync_into, run_with_resync
from strata.streaming.sink import VersionedTable


def test_resync_into_fresh_location(spark):
    folder = tempfile.mkdtemp(prefix="resync-test-")
    current = VersionedTable(spark, f"{folder}/v1")
    replica = spark.createDataFrame([("A", 1, "x"), ("A", 2, "x"), ("B", 2, "x")], "t string, k int, v string")
    current.write(replica.withColumn("_operation", F.lit("U")), 0)
    snapshot = spark.createDataFrame([("A", 1, "y", 0), ("A", 5, "y", None)],
                                     "t string, k int, v string, _fivetran_deleted tinyint")
    fresh = resync_into(spark, current, snapshot, ["t", "k"], "t", f"{folder}/v2")
    got = sorted((r.t, r.k, r.v, r._operation) for r in fresh.read().collect())
    assert got == [("A", 1, "y", "I"), ("A", 5, "y", "I"), ("B", 2, "x", "U")]
    assert current.read().count() == 3, "the old location is left as it was"
    assert fresh.read(before=0).count() == 3, "the first micro-batch of a fresh stream sees the repaired rows"


def test_run_with_resync_retries_reloads_only(spark):
    calls = []

    def run(target, checkpoint):
        calls.append((target, checkpoint))
        if len(calls) == 1:
            raise RuntimeError("java.io.FileNotFoundException: part-0001.parquet")
        return target

    assert run_with_resync(run, "t1", "c1", lambda: ("t2", "c2")) == "t2"
    assert calls == [("t1", "c1"), ("t2", "c2")]

    def broken(target, checkpoint):
        raise ValueError("bad column")

    with pytest.raises(ValueError):
        run_with_resync(broken, "t1", "c1", lambda: ("t2", "c2"))
    assert not looks_like_reload(ValueError("bad column"))


def test_append_only_stream_rows_arrive_as_inserts(spark):
    folder = tempfile.mkdtemp(prefix="append-test-")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    rows.write.parquet(f"{folder}/src")
    stream = read_append_only_stream(spark, f"{folder}/src", rows.schema)
    q = stream.writeStream.format("memory").queryName("append_only_test").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.sql("SELECT k, _change_type, _commit_version FROM append_only_test").collect()
    assert sorted(tuple(r) for r in got) == [(1, "insert", 0), (2, "insert", 0)]


def test_only_preimages(spark):
    df = spark.createDataFrame([(1, "update_preimage"), (1, "update_postimage"), (2, "insert")],
                               "k int, _change_type string")
    assert [r.k for r in only_preimages(df).collect()] == [1]


def test_surrogate_rule():
    assert surrogate_column(["code"], ["string"]) == "code_sk"
    assert surrogate_column(["invoice_id"], ["bigint"]) is None
    assert surrogate_column(["invoice_id", "line_no"], ["bigint", "int"]) is None
