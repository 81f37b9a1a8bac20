"""State that outlives a run: tables, progress and numbers that a later run finds and continues, also after a crash."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strata.functions.flags import deleting
from strata.operators.append_only import appended_replica
from strata.operators.history import scd2
from strata.operators.replicate import tag_source, visible
from compare import assert_same
from strata.plans import audit, bronze, gold, silver
from strata.sources.tables import read_table
from strata.streaming.history import HistoryTable
from strata.streaming.recovery import adopt_snapshot, history_through_reload, replicate_through_reload
from strata.streaming.silver import SilverSpec, silver_stream
from strata.streaming.sink import BASE_VERSION, VersionedTable
from strata.streaming.streams import (
    append_only_stream,
    fan_in_streams,
    image_stage_stream,
    merge_fan_in_stream,
    replicate_stream,
)

FEED = ("t string, k string, v string, _fivetran_deleted tinyint, _change_type string, _commit_version bigint, "
        "_commit_timestamp timestamp")
KEYS = ["t", "k"]


def day(n):
    return dt.datetime(2026, 2, n, tzinfo=dt.timezone.utc)


def change(t, k, v, kind, version, flag=0):
    return t, k, v, flag, kind, version, day(version)


BATCHES = [
    [change("A", "x", "1", "insert", 1), change("A", "y", "1", "insert", 1), change("B", "x", "1", "insert", 1)],
    [change("A", "x", "1", "update_preimage", 2), change("A", "x", "2", "update_postimage", 2), change("A", "y", "1", "delete", 2),
     change("A", "z", "2", "insert", 2)],
    [change("A", "y", "3", "insert", 3), change("B", "x", "1", "update_preimage", 3), change("B", "x", "3", "update_postimage", 3, 1)],
]


@pytest.fixture
def arrive(spark, tmp_path):
    """Adds change rows to the feed folder as new files."""
    def add(rows, folder="feed"):
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(str(tmp_path / folder))
    return add


@pytest.fixture
def schema(spark):
    return spark.createDataFrame([], FEED).schema


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


class Crash(Exception):
    """Made up for the test: the job dies after it wrote a batch."""


def crashing(batch_id):
    raise Crash


def test_rows_keep_their_surrogates(spark, tmp_path, arrive, schema):
    seen, ever = {}, {}
    for i, rows in enumerate(BATCHES):
        arrive(rows)
        run = lambda **kw: replicate_stream(spark, str(tmp_path / "feed"), schema, KEYS, str(tmp_path / "bronze"), str(tmp_path / "progress"),
                                            tenant_column="t", surrogate="k_sk", **kw)
        if i == 1:
            with pytest.raises(StreamingQueryException, match="Crash"):
                run(on_batch_written=crashing)
        now = {(r.t, r.k): r.k_sk for r in run().read().collect()}
        assert all(now[key] == seen[key] for key in now.keys() & seen.keys())
        for key in now.keys() - seen.keys():
            assert now[key] > max(ever.values(), default=0), "a number once given is not given again"
        ever.update({(key, i): number for key, number in now.items()})
        seen = now
    assert set(seen) == {("A", "x"), ("A", "y"), ("A", "z")}


def test_a_tenant_added_between_runs_is_merged(spark, tmp_path, arrive, schema):
    """The newest changes arrive first, and a tenant joins after the first run."""
    tagged = tag_source(spark.createDataFrame([], schema), "raw", "t").schema
    for rows, names in ((BATCHES[2], ["A"]), (BATCHES[0] + BATCHES[1], ["A", "B"]), ([], ["B"])):
        if rows:
            arrive(rows)
        fan_in_streams(spark, str(tmp_path / "feed"), schema, KEYS, names, "raw", str(tmp_path / "fan_in"), str(tmp_path / "progress"), "t")
        table = merge_fan_in_stream(spark, str(tmp_path / "fan_in"), tagged, ["_source", "k"], str(tmp_path / "unified"),
                                    str(tmp_path / "merged"), tenant_column="_source", guarded=True)
    assert values(visible(table.read()), "_source", "k", "v") == [("raw.A", "x", "2"), ("raw.A", "y", "3"), ("raw.A", "z", "2")]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_appended_rows_count_once_in_any_order(spark, tmp_path, order):
    ddl = "t string, k int, v string, at int, _fivetran_deleted tinyint"
    parts = [[("A", 1, "a", 1, 0), ("A", 2, None, 1, 0)], [("A", 1, "b", 3, 0), ("A", 1, "a", 1, 0), ("A", 2, "x", 2, 1)],
             [("A", 1, "c", 2, None), ("B", 1, "a", 1, None), ("A", 1, "b", 3, 0)]]
    for i in order:
        spark.createDataFrame(parts[i], ddl).write.mode("append").parquet(str(tmp_path / "table"))
        history, newest = append_only_stream(spark, str(tmp_path / "table"), spark.createDataFrame([], ddl).schema, ["t", "k"],
                                             "at", str(tmp_path / "state"), str(tmp_path / "progress"), "t")
    assert values(appended_replica(newest.read()), "t", "k", "v", "versions") == [("A", 1, "b", 3), ("B", 1, "a", 1)]
    assert sum(spark.read.parquet(history.path(v)).count() for v in history.versions()) == 6


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_image_stages_do_not_depend_on_the_split(spark, tmp_path, arrive, schema, order):
    for i in order:
        arrive(BATCHES[i])
        after, before = image_stage_stream(spark, str(tmp_path / "feed"), schema, KEYS, str(tmp_path / "stages"), str(tmp_path / "progress"))
    assert values(after.read(), "t", "k", "v", "_operation") == [
        ("A", "x", "2", "update_postimage"), ("A", "y", "3", "insert"), ("A", "z", "2", "insert"), ("B", "x", "3", "delete")]
    assert values(before.read(), "t", "k", "v", "_commit_version") == [("A", "x", "1", 2), ("B", "x", "1", 3)]


def test_a_stage_follows_its_table_through_a_crash(spark, tmp_path, arrive, schema):
    """The crash comes after the table is written and before the stage is; the retry does only the rest."""
    stage = VersionedTable(spark, str(tmp_path / "stage"))
    stage.write(spark.createDataFrame([("A", "x", 1), ("A", "w", 1), ("B", "x", 1)], "t string, k string, line int"), BASE_VERSION)
    spec = SilverSpec(keys=KEYS, columns="t string, k string, v string", merge_type="delete_update_insert",
                      join="SELECT *, concat(v, '!') AS louder FROM {changes}", mapping={"v": "louder"})
    run = lambda **kw: silver_stream(spark, str(tmp_path / "feed"), schema, spec, str(tmp_path / "silver"), str(tmp_path / "progress"),
                                     stages={stage.root: KEYS}, **kw)
    arrive(BATCHES[1])
    with pytest.raises(StreamingQueryException, match="Crash"):
        run(on_batch_written=crashing)
    assert stage.read().count() == 3
    assert values(run().read(), "k", "v") == [("x", "2!"), ("z", "2!")]
    assert values(stage.read(), "t", "k") == [("A", "w"), ("B", "x")]
    arrive(BATCHES[2])
    run()
    assert values(stage.read(), "t", "k") == [("A", "w")]


def test_replication_goes_on_after_a_reload(spark, tmp_path, arrive, schema):
    snapshot = spark.createDataFrame([("A", "x", "new", 0), ("A", "q", "new", None), ("A", "y", "new", 1)],
                                     "t string, k string, v string, _fivetran_deleted tinyint")
    run = lambda: replicate_through_reload(spark, str(tmp_path / "feed"), schema, KEYS, snapshot, day(3), str(tmp_path / "state"), "t")
    arrive(BATCHES[0] + BATCHES[1])
    assert values(run().read(), "t", "k", "v") == [("A", "q", "new"), ("A", "x", "new"), ("B", "x", "1")]
    arrive(BATCHES[2])
    arrive([change("A", "x", "late", "update_postimage", 2)])  # committed before the reload, so the snapshot has it
    assert values(run().read(), "t", "k", "v") == [("A", "q", "new"), ("A", "x", "new"), ("A", "y", "3")]


def test_later_snapshots_are_applied_as_differences(spark, tmp_path):
    ddl = "k int, v string, _fivetran_deleted tinyint"
    table = VersionedTable(spark, str(tmp_path / "replica"))
    for rows, versions in (([(1, "a", 0), (2, None, 0), (3, "c", 1)], 1), ([(1, "a", 0), (2, None, 0), (3, "c", 1)], 1),
                           ([(1, "a", 0), (2, "b", None), (4, "d", 0)], 2), ([(4, "d", 1)], 3)):
        replica = adopt_snapshot(table, spark.createDataFrame(rows, ddl), ["k"], ["v"])
        assert values(replica, "k", "v") == [(k, v) for k, v, flag in rows if not flag]
        assert len(table.versions()) == versions


def test_a_history_batch_rewrites_only_its_buckets(spark, tmp_path, schema):
    rows = [change("A", f"k{i}", "1", "insert", 1) for i in range(30)]
    late = [change("A", "k7", "3", "update_postimage", 3), change("A", "k7", "2", "update_postimage", 2)]
    history = HistoryTable(spark, str(tmp_path), KEYS, deleting(), buckets=8)
    for number, batch in enumerate([rows, late[:1], late[1:], late[1:]]):
        history.apply(spark.createDataFrame(batch, schema), min(number, 2))
    versions = history.history.latest_per_tenant()
    assert len(versions) > 4 and sorted(versions.values())[-2:] == [0, 2]
    columns = ["k", "v", "__START_AT", "__END_AT", "__START_VERSION"]
    assert values(history.read(), *columns) == values(scd2(spark.createDataFrame(rows + late, schema), KEYS, deleting()), *columns)
    assert history.read().select("sk").distinct().count() == 32


@pytest.mark.parametrize("most_parts", [2, 16])
def test_a_history_batch_writes_only_its_changes_and_new_ends(spark, tmp_path, schema, most_parts):
    """Late changes, deletes and copies included; after ``most_parts`` batches the buckets are written anew."""
    rows = [change("A", f"k{i}", f"{v}", "delete" if (i + v) % 5 == 0 else "update_postimage", v) for i in range(12) for v in range(1, 8)]
    history = HistoryTable(spark, str(tmp_path), KEYS, deleting(), buckets=2, most_parts=most_parts)
    known = {}
    for number, versions in enumerate([(6, 7), (1,), (4, 1), (5,), (2, 3)]):
        history.apply(spark.createDataFrame([r for r in rows if r[5] in versions], schema), number)
        found = {(r.k, r["__START_VERSION"]): r.sk for r in history.read().collect()}
        assert known.items() <= found.items() and len(set(found.values())) == len(found)
        known = found
        stored = spark.read.parquet(f"{tmp_path}/history/data/v={number:012d}")
        if number < most_parts:
            assert stored.where("__rest IS NOT NULL").count() <= 12 * len(versions) and stored.count() <= 2 * 12 * len(versions)
    columns = ["k", "v", "__START_AT", "__END_AT", "__START_VERSION"]
    assert values(history.read(), *columns) == values(scd2(spark.createDataFrame(rows, schema), KEYS, deleting()), *columns)


def test_the_party_dimension_keeps_its_keys_as_the_feed_grows(spark, tmp_path, sf001):
    changes = read_table(spark, sf001, "party_changes")
    half = changes.approxQuantile("_commit_version", [0.5], 0.1)[0]
    found = []
    for i, part in enumerate([changes.where(F.col("_commit_version") <= half), changes]):
        part.write.parquet(str(tmp_path / f"{i}/party_changes.parquet"))
        dimension = gold.gold_party_dimension(spark, str(tmp_path / str(i)), str(tmp_path / "state"))
        found.append({(r.source_schema, r.party_id, r["__START_VERSION"]): r.sk for r in dimension.collect()})
    first, second = found
    assert 0 < len(first) < len(second) == len(set(second.values()))
    assert all(second[version] == sk for version, sk in first.items())


def test_all_runs_share_one_audit_history(spark, tmp_path, sf001):
    path = str(tmp_path / "history")
    once = audit.audit_history(spark, sf001, path).count()
    assert audit.audit_history(spark, sf001, path).count() == 2 * once
    assert spark.read.parquet(path).select("data").distinct().count() == 2


def test_enrichment_joins_inside_each_micro_batch(spark, tmp_path, sf001):
    """The same feed, cut into files of rising versions that arrive one by one, gives the same silver table."""
    feed, party = read_table(spark, sf001, "invoice_changes"), silver.party_replica(spark, sf001)
    cuts = [-1, *feed.approxQuantile("_commit_version", [0.3, 0.6], 0.05), 1e18]
    for low, high in itertools.pairwise(cuts):
        part = feed.where((F.col("_commit_version") > low) & (F.col("_commit_version") <= high))
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        table = silver_stream(spark, str(tmp_path / "feed"), feed.schema, silver.enriched_invoice_spec(feed, party),
                              str(tmp_path / "silver"), str(tmp_path / "progress"))
    assert len(table.versions()) == 3
    whole = silver.enrich_batch(spark, sf001)
    assert table.read().count() == whole.count() and table.read().exceptAll(whole).isEmpty()


def test_a_history_goes_on_after_a_reload(spark, tmp_path, arrive, schema):
    """Also when the job dies right after the snapshot was applied, and when the source counts its versions anew."""
    snapshot = spark.createDataFrame([("A", "x", "2", 0), ("A", "q", "new", None), ("A", "z", "other", 0), ("A", "y", "1", 1)],
                                     "t string, k string, v string, _fivetran_deleted tinyint")
    run = lambda **kw: history_through_reload(spark, str(tmp_path / "feed"), schema, KEYS, ["v"], deleting(), snapshot, day(3),
                                              str(tmp_path / "state"), "t", **kw).read()
    arrive(BATCHES[0] + BATCHES[1])

    def crash():
        raise Crash
    with pytest.raises(Crash):
        run(on_snapshot_applied=crash)
    columns = ["t", "k", "v", "__START_AT", "__END_AT"]
    first = run().collect()
    assert sorted((r.t, r.k, r.v, r["__END_AT"] is None) for r in first) == [
        ("A", "q", "new", True), ("A", "x", "1", False), ("A", "x", "2", True), ("A", "y", "1", False), ("A", "z", "2", False),
        ("A", "z", "other", True), ("B", "x", "1", True)]
    arrive([("A", "x", "9", 0, "update_postimage", 1, day(5)), ("A", "x", "late", 0, "update_postimage", 9, day(1))])
    second = run()
    sk = {(r.t, r.k, r.v): r.sk for r in second.collect()}
    assert len(set(sk.values())) == len(first) + 1 and all(sk[r.t, r.k, r.v] == r.sk for r in first)
    assert [r.v for r in second.where("k = 'x' AND t = 'A' AND __END_AT IS NULL").collect()] == ["9"]
    assert second.where("v = 'late'").isEmpty() and second.select(*columns).distinct().count() == len(first) + 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_open_versions_after_a_reload_are_the_replica(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    current = gold.history_through_reload(spark, folder).where("__END_AT IS NULL").select(*gold.INVOICE_COLUMNS)
    columns = ", ".join(gold.INVOICE_COLUMNS)
    assert_same(current, f"SELECT {columns} FROM ({bronze.REPLICATE_THROUGH_RELOAD_SQL})", folder)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_facts_find_their_party_version(spark, data_dir, tmp_path, scale):
    folder, state = f"{data_dir}/{scale}", str(tmp_path)
    facts = gold.gold_billing_star(spark, folder, state)
    assert_same(facts.drop("party_sk"), gold.BILLING_STAR_SQL, folder)
    links = lambda df: {(r.source_schema, r.party_id, r.party_version): r.party_sk for r in df.where("party_version IS NOT NULL").collect()}
    known = {(r.source_schema, r.party_id, r["__START_VERSION"]): r.sk for r in VersionedTable(spark, f"{state}/dimension").read().collect()}
    assert links(facts).items() <= known.items() and len(set(known.values())) == len(known)
    assert facts.where("(party_sk IS NULL) != (party_version IS NULL)").isEmpty()
    assert links(gold.gold_billing_star(spark, folder, state)) == links(facts)
