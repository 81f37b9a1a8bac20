"""Type-2 history: golden intervals in every arrival order, incremental equals one-shot, the skew-safe
next-change window against a plain window, and point-in-time lookups against a brute-force interval join."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.flags import deleting
from strata.operators.asof import valid_versions
from strata.operators.history import (
    build_versions,
    number_versions,
    opened_versions,
    scd2,
    scd2_apply_batch,
    with_next,
    with_previous,
    with_validity,
)

FEED = ("k int, v string, _fivetran_deleted tinyint, _change_type string, _commit_version bigint, "
        "_commit_timestamp timestamp")


def t(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)


def intervals(df):
    return sorted((r.k, r.v, r["__START_AT"].day, r["__END_AT"].day if r["__END_AT"] else None) for r in df.collect())


# One key: insert a at t1, update to b at t2, delete at t3, insert c at t5.
GOLDEN = [(1, "a", 0, "insert", 1, t(1)), (1, "b", 0, "update_postimage", 2, t(2)),
          (1, "a", 0, "update_preimage", 2, t(2)), (1, "b", 0, "delete", 3, t(3)), (1, "c", 0, "insert", 4, t(5))]
EXPECTED = [(1, "a", 1, 2), (1, "b", 2, 3), (1, "c", 5, None)]


def test_golden_history(spark):
    df = spark.createDataFrame(GOLDEN, FEED)
    out = scd2(df, ["k"], deleting())
    assert intervals(out) == EXPECTED
    assert out.select("sk").distinct().count() == 3


def test_every_arrival_order_gives_the_same_intervals(spark):
    """All 120 orders at once: each is a key of its own, and batch i holds every key's i-th arrival."""
    orders = list(itertools.permutations(GOLDEN))
    history = log = None
    high = 0
    for arrivals in zip(*orders):
        batch = spark.createDataFrame([(k, *row[1:]) for k, row in enumerate(arrivals)], FEED)
        history, log, high = scd2_apply_batch(history, log, batch, ["k"], deleting(), high)
    assert intervals(history) == sorted((k, *row[1:]) for k in range(len(orders)) for row in EXPECTED)


def test_incremental_keeps_surrogates_and_equals_one_shot(spark):
    rows = GOLDEN + [(2, "x", 0, "insert", 2, t(2)), (2, "y", 1, "update_postimage", 4, t(4)),
                     (2, "z", 0, "insert", 5, t(6))]
    df = spark.createDataFrame(rows, FEED)
    h1, log, high = scd2_apply_batch(None, None, df.where("_commit_version <= 2"), ["k"], deleting(), 0)
    first = {(r.k, r["__START_VERSION"]): r.sk for r in h1.collect()}
    h2, log, high = scd2_apply_batch(h1, log, df.where("_commit_version > 2"), ["k"], deleting(), high)
    second = {(r.k, r["__START_VERSION"]): r.sk for r in h2.collect()}
    assert all(second[k] == v for k, v in first.items())
    assert len(set(second.values())) == len(second)
    assert intervals(h2) == intervals(scd2(df, ["k"], deleting()))
    # A late batch (older versions after newer ones) lands in place.
    late, _, _ = scd2_apply_batch(None, None, df.where("_commit_version > 2"), ["k"], deleting(), 0)
    late, _, _ = scd2_apply_batch(late, df.where("_commit_version > 2"), df.where("_commit_version <= 2"), ["k"],
                                  deleting(), 100)
    assert intervals(late) == intervals(h2)


def test_a_batch_moves_and_numbers_known_changes_at_most_once(spark, tmp_path):
    df = spark.createDataFrame(GOLDEN, FEED)
    _, log, high = scd2_apply_batch(None, None, df.where("_commit_version < 4"), ["k"], deleting(), 0)
    log.write.parquet(str(tmp_path / "log"))
    _, log, issued = scd2_apply_batch(None, spark.read.parquet(str(tmp_path / "log")), df.where("_commit_version = 4"), ["k"],
                                      deleting(), high)
    assert issued == high + 1
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning(k#") == 1 and "hashpartitioning(k#" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("block_size", [4, 1 << 16])
def test_late_batches_with_copies_and_hot_keys_equal_one_shot(spark, tmp_path, block_size):
    rng = random.Random(3)
    kinds = ["insert", "update_postimage", "update_postimage", "delete"]
    rows = [(k, f"{k}.{v}", 0, rng.choice(kinds), v, t(rng.randint(1, 28))) for k in range(6) for v in range(1, 3 + 4 * k)]
    mixed = rng.sample(rows, len(rows))
    log, high, known = None, 0, {}
    for i, batch in enumerate([mixed[::3], mixed[1::3] + mixed[:6], mixed[2::3]]):
        _, log, high = scd2_apply_batch(None, log, spark.createDataFrame(batch, FEED), ["k"], deleting(), high, block_size=block_size)
        log.write.parquet(str(tmp_path / str(i)))
        log = spark.read.parquet(str(tmp_path / str(i)))
        versions = opened_versions(log, deleting())
        numbers = {(r.k, r["__START_VERSION"]): r.sk for r in versions.collect()}
        assert known.items() <= numbers.items() and len(set(numbers.values())) == len(numbers)
        known = numbers
    columns = ["k", "v", "__START_AT", "__END_AT", "__START_VERSION"]
    once = scd2(spark.createDataFrame(rows, FEED), ["k"], deleting())
    assert sorted(map(str, versions.select(columns).collect())) == sorted(map(str, once.select(columns).collect()))


@pytest.mark.parametrize("block_size", [4, 1 << 16])
def test_version_numbers_do_not_depend_on_blocks(spark, block_size):
    rows = [(k, v) for k in range(5) for v in range(k, 12 * k, k + 1)]
    found = number_versions(spark.createDataFrame(rows, "k int, __START_VERSION long"), ["k"], "n", block_size)
    want = [(k, v, 1 + sum(j == k and w < v for j, w in rows)) for k, v in rows]
    assert sorted(map(tuple, found.collect())) == want


def test_blocked_next_equals_plain_lead_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for v in range(1, 400):
        rows.append((0, v, 0 if rnd.random() < 0.1 else 1, rnd.randint(0, 1000)))  # key 0 is hot
        if rnd.random() < 0.3:
            rows.append((rnd.randint(1, 20), v, 1, rnd.randint(0, 1000)))
    df = spark.createDataFrame(rows, "k int, ver bigint, tb int, val int").dropDuplicates(["k", "ver", "tb"])
    blocked = with_next(df, ["k"], "ver", "tb", "val", "nxt", block_size=16)
    plain = df.withColumn("nxt", F.lead("val").over(Window.partitionBy("k").orderBy("ver", "tb")))
    assert sorted(tuple(r) for r in blocked.collect()) == sorted(tuple(r) for r in plain.collect())


def test_point_in_time_against_brute_force(spark):
    rnd = random.Random(11)
    changes, probes = [], []
    for k in range(6):
        for v in range(1, 15):
            kind = rnd.choice(["insert", "update_postimage", "update_postimage", "delete"])
            # Commit times mostly rise with the version but sometimes run backwards.
            day = min(28, max(1, v * 2 + rnd.choice([0, 0, 0, -5, 3])))
            changes.append((k, f"v{k}.{v}", 0, kind, v, t(day)))
        for p in range(10):
            probes.append((k * 100 + p, k, t(rnd.randint(1, 28))))
    ch = spark.createDataFrame(changes, FEED)
    pr = spark.createDataFrame(probes, "pid int, k int, at timestamp")
    deletes = F.col("_change_type") == "delete"
    got = {r.pid: r["__START_VERSION"] for r in valid_versions(pr, ["pid"], ["k"], "at", ch, deletes).collect()}
    versions = build_versions(ch, ["k"], deletes).collect()
    for pid, k, at in probes:
        at = at.replace(tzinfo=None)
        ok = [r["__START_VERSION"] for r in versions if r.k == k and r["__START_AT"] <= at
              and (r["__END_AT"] is None or at < r["__END_AT"])]
        assert got[pid] == (max(ok) if ok else None), pid


@pytest.mark.parametrize("block_size", [2, 1 << 16])
def test_previous_states_and_validity_do_not_depend_on_blocks(spark, block_size):
    """Commit times run backwards here and there; a plain loop over each key's changes tells what is right."""
    rng = random.Random(5)
    rows = [(k, v, f"s{rng.randrange(3)}", dt.datetime(2026, 1, 1 + rng.randrange(28)), kind)
            for k in range(6) for v in sorted(rng.sample(range(40), 12)) for kind in ("update_preimage", "update_postimage")]
    df = spark.createDataFrame(rows + rows[:9], "k int, _commit_version long, s string, _commit_timestamp timestamp, _change_type string")
    found = {(r.k, r._commit_version): r for r in with_previous(df, ["k"], F.struct("s"), images=True, block_size=block_size).collect()}
    valid = {(r.k, r._commit_version): r.valid_until for r in with_validity(df, ["k"], block_size=block_size).collect()}
    after = {(k, v): (s, t) for k, v, s, t, kind in rows if kind == "update_postimage"}
    images = {(k, v): s for k, v, s, _, kind in rows if kind == "update_preimage"}
    assert set(found) == set(after)
    for (k, v), (_, at) in after.items():
        lower = [w for j, w in after if j == k and w < v]
        assert found[k, v].before.s == images[k, v]
        assert found[k, v].previous == ((after[k, max(lower)][0],) if lower else None)
        until = min((t for (j, w), (_, t) in after.items() if j == k and w > v), default=None)
        assert valid.get((k, v), "never") == ("never" if until is not None and until <= at else until)
