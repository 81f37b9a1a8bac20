"""Stage draining, enrichment landing, stage upserts and dependent cascades on small stages."""

from __future__ import annotations

import pytest

from strata.operators import enrich as en


def test_drain_rules(spark):
    flagged = spark.createDataFrame(
        [(1, True, "delete"), (2, True, "update_postimage"), (3, False, "delete"), (4, False, "insert"),
         (5, None, "delete"), (6, None, "insert")], "k int, flag boolean, _operation string")
    stage = flagged.drop("flag")
    left = sorted(r.k for r in en.drain(stage, flagged, ["k"]).collect())
    assert left == [4, 5, 6]
    assert sorted(r.k for r in en.consumed_complement(flagged).collect()) == [4, 5, 6]


def test_flag_known_and_unknown_partners(spark):
    stage = spark.createDataFrame([(1, "insert"), (2, "insert"), (3, "delete")], "p int, _operation string")
    partner = spark.createDataFrame([(1, "open")], "p int, status string")
    known = spark.createDataFrame([(1,), (2,)], "p int")
    out = {r.p: (r.flag, r.status) for r in en.flag_partners(stage, partner, ["p"], {"status": "status"},
                                                               known=known).collect()}
    assert out == {1: (True, "open"), 2: (False, None), 3: (None, None)}


def test_land_deletes_and_upserts(spark):
    target = spark.createDataFrame([(1, "old"), (9, "keep")], "k int, v string")
    flagged = spark.createDataFrame([(1, "new", "update_postimage", True), (2, "x", "insert", False),
                                     (3, "y", "insert", True), (9, "z", "delete", None)],
                                    "k int, v string, _operation string, flag boolean")
    out = sorted(tuple(r) for r in en.land(target, flagged, ["k"], ["k", "v"]).collect())
    assert out == [(1, "new"), (3, "y")]


def test_stage_upsert_keeps_deletes_and_rejects_other_merge_types(spark):
    stage = spark.createDataFrame([(1, "a", "insert")], "k int, v string, _operation string")
    batch = spark.createDataFrame([(1, "a", "delete"), (2, "b", "insert")], "k int, v string, _operation string")
    out = sorted(tuple(r) for r in en.upsert_stage(stage, batch, ["k"]).collect())
    assert out == [(1, "a", "delete"), (2, "b", "insert")]
    assert en.upsert_stage(stage, batch.limit(0), ["k"]) is stage
    with pytest.raises(ValueError):
        en.upsert_stage(stage, batch, ["k"], merge_type="delete_update")


def test_cascade_removes_children_of_batch_parents(spark):
    stage = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "parent int, line int")
    batch = spark.createDataFrame([(1, True)], "parent int, deleting boolean")
    assert sorted(tuple(r) for r in en.cascade(stage, batch, ["parent"]).collect()) == [(2, 1)]
