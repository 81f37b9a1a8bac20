"""Golden cases for every merge shape, the duplicate-match error, schema evolution and emitted changes."""

from __future__ import annotations

import pytest

from strata.operators import merge as mg

TARGET = [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
SOURCE = [(1, "A", "update"), (2, "B", "delete"), (3, "C", None), (5, "E", "insert"), (6, "F", "delete")]
DELETE = "s.op = 'delete'"
LIVE = "s.op <> 'delete'"


@pytest.fixture()
def sides(spark):
    t = spark.createDataFrame(TARGET, "id int, v string")
    s = spark.createDataFrame(SOURCE, "id int, v string, op string")
    return t, s


def rows(df):
    return sorted(tuple(r) for r in df.select("id", "v").collect())


def test_delete_without_condition(sides):
    t, s = sides
    assert rows(mg.merge_delete(t, s, ["id"])) == [(4, "d")]


def test_delete_with_condition(sides):
    t, s = sides
    assert rows(mg.merge_delete(t, s, ["id"], DELETE)) == [(1, "a"), (3, "c"), (4, "d")]


def test_update(sides):
    t, s = sides
    assert rows(mg.merge_update(t, s.drop("op"), ["id"], condition=None).where("id <= 4")) == \
        [(1, "A"), (2, "B"), (3, "C"), (4, "d")]
    assert rows(mg.merge_update(t, s, ["id"], set={"v": "s.v"}, condition=LIVE)) == \
        [(1, "A"), (2, "b"), (3, "c"), (4, "d")]


def test_delete_update(sides):
    t, s = sides
    assert rows(mg.merge_delete_update(t, s, ["id"], DELETE, LIVE)) == [(1, "A"), (3, "c"), (4, "d")]


def test_update_insert(sides):
    t, s = sides
    assert rows(mg.merge_upsert(t, s, ["id"], LIVE, LIVE)) == [(1, "A"), (2, "b"), (3, "c"), (4, "d"), (5, "E")]


def test_all_clauses(sides):
    t, s = sides
    assert rows(mg.merge_all_clauses(t, s, ["id"], DELETE, LIVE, LIVE)) == [(1, "A"), (3, "c"), (4, "d"), (5, "E")]


def test_full_sync(sides):
    t, s = sides
    assert rows(mg.merge_full_sync(t, s, ["id"], LIVE, LIVE)) == [(1, "A"), (2, "b"), (3, "c"), (5, "E")]


def test_several_source_rows_matching_one_target_row_fail(spark):
    t = spark.createDataFrame([(1, "a")], "id int, v string")
    s = spark.createDataFrame([(1, "x"), (1, "y")], "id int, v string")
    with pytest.raises(Exception, match="several source rows"):
        mg.merge_upsert(t, s, ["id"]).collect()
    # A delete-only merge tolerates repeated source keys.
    assert mg.merge_delete(t, s, ["id"]).count() == 0


def test_unmatched_repeats_are_all_inserted(spark):
    t = spark.createDataFrame([(1, "a")], "id int, v string")
    s = spark.createDataFrame([(2, "x"), (2, "y")], "id int, v string")
    assert sorted(rows(mg.merge_upsert(t, s, ["id"]))) == [(1, "a"), (2, "x"), (2, "y")]


def test_null_keys_never_match(spark):
    t = spark.createDataFrame([(None, "a")], "id int, v string")
    s = spark.createDataFrame([(None, "b")], "id int, v string")
    out = mg.merge_upsert(t, s, ["id"])
    assert sorted(r.v for r in out.collect()) == ["a", "b"]


def test_update_can_write_null(spark):
    t = spark.createDataFrame([(1, "a")], "id int, v string")
    s = spark.createDataFrame([(1, None)], "id int, v string")
    assert rows(mg.merge_upsert(t, s, ["id"])) == [(1, None)]


def test_schema_evolution_adds_source_columns(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    s = spark.createDataFrame([(2, "B", 0.5), (3, "C", None)], "id int, v string, extra double")
    out = mg.merge(t, s, ["id"], matched=[mg.Update()], not_matched=[mg.Insert()])
    assert out.columns == ["id", "v", "extra"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", None), (2, "B", 0.5), (3, "C", None)]


def test_target_only_columns_survive_updates(spark):
    t = spark.createDataFrame([(1, "a", "keep")], "id int, v string, note string")
    s = spark.createDataFrame([(1, "A")], "id int, v string")
    out = mg.merge_upsert(t, s, ["id"])
    assert [tuple(r) for r in out.collect()] == [(1, "A", "keep")]


def test_changes_emitted_by_a_merge(sides):
    t, s = sides
    plan = mg.plan_merge(t, s.withColumn("__del", s.op == "delete").drop("op"), ["id"],
                         matched=[mg.Delete("s.__del"), mg.Update()], not_matched=[mg.Insert("NOT s.__del")])
    got = sorted((r.id, r.v, r._change_type) for r in plan.changes().collect())
    assert got == [(1, "A", "update_postimage"), (1, "a", "update_preimage"), (2, "b", "delete"),
                   (3, "C", "update_postimage"), (3, "c", "update_preimage"), (5, "E", "insert")]


def test_unknown_merge_type_fails_before_reading(spark):
    with pytest.raises(ValueError):
        mg.check_merge_type("upsert")


def test_conditional_delete_with_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "k int, v int")
    source = spark.createDataFrame([(1, 9), (1, 1), (2, 1), (2, 1)], "k int, w int")
    assert sorted(r.k for r in mg.merge_delete(target, source, ["k"], "s.w > t.v").collect()) == [2, 3]
