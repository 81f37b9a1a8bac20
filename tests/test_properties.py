"""Properties on random small feeds: any split into rising-version batches gives the one-shot replica, a
difference applied to its old side gives the new side, and the history's open versions are the replica."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.flags import deleting
from strata.operators.changes import diff
from strata.operators.history import scd2
from strata.operators.replicate import apply_changes, replicate

FEED = ("k int, v string, _fivetran_deleted tinyint, _change_type string, _commit_version bigint, "
        "_commit_timestamp timestamp")
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

change = st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", None]), st.sampled_from([0, 1, None]),
                   st.sampled_from(["insert", "update_postimage", "delete"]))
feeds = st.lists(st.lists(change, min_size=1, max_size=4), min_size=1, max_size=6)


def build(spark, versions):
    rows, seen = [], set()
    for ver, changes in enumerate(versions, start=1):
        for k, v, flag, kind in changes:
            if (k, ver) in seen:
                continue
            seen.add((k, ver))
            # Commit times step back sometimes, as skewed commits do.
            when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=ver * 3 - (ver % 3) * 4)
            rows.append((k, v, flag, kind, ver, when))
    return spark.createDataFrame(rows, FEED)


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@SLOW
@given(versions=feeds, cut=st.integers(1, 6))
def test_split_batches_equal_one_shot(spark, versions, cut):
    df = build(spark, versions)
    whole = rows_of(replicate(df, ["k"]), ["k", "v", "_operation"])
    first, second = df.where(F.col("_commit_version") < cut), df.where(F.col("_commit_version") >= cut)
    target = replicate(first, ["k"]) if not first.isEmpty() else None
    if not second.isEmpty():
        target = apply_changes(target, second, ["k"])
    assert rows_of(target, ["k", "v", "_operation"]) == whole


@SLOW
@given(old=st.dictionaries(st.integers(1, 6), st.sampled_from(["x", "y", None]), max_size=5),
       new=st.dictionaries(st.integers(1, 6), st.sampled_from(["x", "y", None]), max_size=5))
def test_difference_round_trips(spark, old, new):
    a = spark.createDataFrame(list(old.items()), "k int, v string")
    b = spark.createDataFrame(list(new.items()), "k int, v string")
    changes = diff(a, b, ["k"], ["v"]).withColumns({
        "_fivetran_deleted": F.lit(0).cast("tinyint"), "_commit_version": F.lit(1).cast("bigint"),
        "_commit_timestamp": F.current_timestamp()})
    out = apply_changes(a.withColumn("_operation", F.lit("I")), changes, ["k"])
    assert rows_of(out, ["k", "v"]) == sorted(new.items())


@SLOW
@given(versions=feeds)
def test_open_versions_are_the_replica(spark, versions):
    df = build(spark, versions)
    history = scd2(df, ["k"], deleting())
    assert history.select("sk").distinct().count() == history.count()
    open_rows = rows_of(history.where(F.col("__END_AT").isNull()), ["k", "v"])
    assert open_rows == rows_of(replicate(df, ["k"]), ["k", "v"])
    per_key = {}
    for r in history.collect():
        per_key.setdefault(r.k, []).append(r["__START_VERSION"])
    assert all(len(v) == len(set(v)) for v in per_key.values())
