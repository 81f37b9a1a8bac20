"""Change-feed operators on small feeds built here, including odd rows: operation codes, latest change,
vanished values, snapshot differences and batch splits."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from strata.operators import changes as ch
from strata.operators.replicate import apply_changes, purge_tenant_orphans, replicate, resync

FEED = ("k int, v string, _fivetran_deleted tinyint, _change_type string, _commit_version bigint, "
        "_commit_timestamp timestamp")


def ts(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED)


@pytest.mark.parametrize("change_type,flag,code", [
    ("insert", 1, "D"), ("insert", 0, "I"), ("insert", None, "I"),
    ("update_postimage", 1, "D"), ("update_postimage", 0, "U"), ("update_postimage", None, "U"),
    ("delete", 1, "D"), ("delete", 0, "D"), ("delete", None, "D"),
])
def test_operation_codes(spark, change_type, flag, code):
    df = feed(spark, [(1, "x", flag, change_type, 1, ts(1))])
    assert ch.classify(df).first()._operation == code


def test_latest_change_orders_by_version_not_time(spark):
    df = feed(spark, [(1, "old", 0, "insert", 1, ts(5)), (1, "new", 0, "update_postimage", 2, ts(2)),
                      (1, "pre", 0, "update_preimage", 2, ts(2))])
    assert ch.latest_change(df, ["k"]).first().v == "new"


def test_insert_beats_delete_in_one_version(spark):
    df = feed(spark, [(1, "gone", 0, "delete", 3, ts(3)), (1, "back", 0, "insert", 3, ts(3))])
    assert ch.latest_change(df, ["k"]).first().v == "back"


def test_null_flag_counts_as_live(spark):
    df = feed(spark, [(1, "a", None, "update_postimage", 1, ts(1)), (2, "b", 1, "update_postimage", 1, ts(1))])
    out = replicate(df, ["k"])
    assert [(r.k, r.v, r._operation) for r in out.collect()] == [(1, "a", "U")]


def test_exact_repeats_do_not_change_the_replica(spark):
    rows = [(1, "a", 0, "insert", 1, ts(1)), (1, "a", 0, "insert", 1, ts(1)), (2, "b", 0, "insert", 1, ts(1))]
    assert sorted(r.k for r in replicate(feed(spark, rows), ["k"]).collect()) == [1, 2]


def test_vanished_values(spark):
    # Row 1's customer goes 10 -> 11 -> 12 in one batch; row 2's stays 20.
    df = spark.createDataFrame([
        (1, 10, "update_preimage"), (1, 11, "update_postimage"), (1, 11, "update_preimage"),
        (1, 12, "update_postimage"), (2, 20, "update_preimage"), (2, 20, "update_postimage")],
        "id int, customer int, _change_type string")
    assert [tuple(r) for r in ch.vanished_values(df, ["id", "customer"]).collect()] == [(1, 10)]


def test_diff_round_trips(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d"), (3, None)], "k int, v string")
    d = ch.diff(old, new, ["k"], ["v"])
    got = sorted((r.k, r.v, r._change_type) for r in d.collect())
    assert got == [(2, "B", "update_postimage"), (2, "b", "update_preimage"), (4, "d", "insert")]
    # Applying the difference to the old rows gives the new rows.
    as_feed = d.withColumns({"_fivetran_deleted": F.lit(0).cast("tinyint"), "_commit_version": F.lit(1).cast("bigint"),
                             "_commit_timestamp": F.current_timestamp()})
    target = old.withColumn("_operation", F.lit("I"))
    out = apply_changes(target, as_feed, ["k"])
    assert sorted((r.k, r.v) for r in out.collect()) == sorted((r.k, r.v) for r in new.collect())


def test_any_ordered_split_gives_the_one_shot_replica(spark):
    rows = [(1, "a", 0, "insert", 1, ts(1)), (2, "b", 0, "insert", 1, ts(1)), (1, "a2", 0, "update_postimage", 2, ts(2)),
            (2, "b", 1, "update_postimage", 3, ts(3)), (3, "c", 0, "insert", 3, ts(3)), (1, "a2", 0, "delete", 4, ts(4)),
            (1, "a3", 0, "insert", 5, ts(5)), (4, "z", 0, "delete", 5, ts(5))]
    df = feed(spark, rows)
    whole = sorted(tuple(r) for r in replicate(df, ["k"]).collect())
    for cut1, cut2 in itertools.combinations(range(1, 6), 2):
        parts = [df.where(F.col("_commit_version") < cut1),
                 df.where((F.col("_commit_version") >= cut1) & (F.col("_commit_version") < cut2)),
                 df.where(F.col("_commit_version") >= cut2)]
        target = None
        for p in parts:
            target = apply_changes(target, p, ["k"]) if not p.isEmpty() else target
        assert sorted(tuple(r) for r in target.collect()) == whole
    # Replaying the last batch again changes nothing.
    again = apply_changes(replicate(df, ["k"]), df.where("_commit_version >= 5"), ["k"])
    assert sorted(tuple(r) for r in again.collect()) == whole


def test_resync_one_tenant(spark):
    target = spark.createDataFrame([("A", 1, "x"), ("A", 2, "x"), ("A", 3, "x"), ("B", 2, "x")],
                                   "t string, k int, v string").withColumn("_operation", F.lit("I"))
    snap = spark.createDataFrame([("A", 1, "y", 0), ("A", 3, "y", 1), ("A", 4, "y", 0)],
                                 "t string, k int, v string, _fivetran_deleted tinyint")
    out = resync(target, snap, ["t", "k"], "t")
    assert sorted((r.t, r.k) for r in out.collect()) == [("A", 1), ("A", 4), ("B", 2)]
    assert {r.v for r in out.where("t = 'A'").collect()} == {"y"}


def test_purge_one_tenant_leaves_others(spark):
    target = spark.createDataFrame([("A", 1), ("A", 2), ("B", 9)], "t string, k int")
    raw = spark.createDataFrame([("A", 1), ("C", 9)], "t string, k int")
    out = purge_tenant_orphans(target, raw, ["t", "k"], "t", "A")
    assert sorted(tuple(r) for r in out.collect()) == [("A", 1), ("B", 9)]
