"""Monitoring jobs over the change feeds: ingestion volume, hot keys, repeated deliveries, commits out of
time order, broken references, entry validation and cheap distinct-key estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.flags import (
    CHANGE_TYPE,
    CHANGE_TYPES,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
)
from strata.operators.history import with_previous
from strata.plans.billing import (
    FEED_KEYS,
    FEEDS,
    INVOICE_KEYS,
    INVOICE_PAYLOAD,
    PARTY_KEYS,
    feed,
    invoice_replica,
    party_replica,
    utc_date,
)
from strata.plans.bronze import LIVE_INVOICE_REPLICA_SQL
from strata.plans.merges import party_replica_sql
from strata.session import run_folder
from strata.sources.tables import read_table
from strata.streaming.sink import materialize

FEED_TABLES = ("invoice_changes", "party_changes", "line_changes")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Feeds whose rows equal in key, version and change type are copies of one row: their repeats are found
# from those few columns, so the wide payload (free text) is never shuffled to count distinct rows.
COPIES_BY_KEY_AND_VERSION = ("invoice_changes", "party_changes")


def tenant_change_volume(spark: SparkSession, root: str) -> DataFrame:
    """Change rows per feed, tenant, UTC day and change type; exact repeated rows count once."""
    parts = []
    for name in FEED_TABLES:
        rows = read_table(spark, root, name)
        group = [F.lit(name).alias("feed"), F.col("source_schema"), utc_date(F.col(COMMIT_TIMESTAMP)).alias("day"),
                 F.col(CHANGE_TYPE)]
        if name in COPIES_BY_KEY_AND_VERSION:
            ident = [c for c in FEED_KEYS[name] if c != "source_schema"] + [COMMIT_VERSION]
            counted = rows.groupBy(*group).agg(F.count_distinct(F.struct(*ident)).alias("change_rows"))
        else:
            counted = rows.dropDuplicates().groupBy(*group).agg(F.count(F.lit(1)).alias("change_rows"))
        parts.append(counted)
    return _union(parts)


TENANT_CHANGE_VOLUME_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, source_schema, CAST(timezone('UTC', _commit_timestamp) AS DATE) AS day, _change_type,
       count(*) AS change_rows FROM (SELECT DISTINCT * FROM {t}) GROUP BY ALL""" for t in FEED_TABLES)


def hot_key_report(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The invoice keys rewritten in the most distinct versions (a top-k report: the limit is the feature)."""
    per_key = feed(spark, root, "invoice_changes").groupBy(*INVOICE_KEYS).agg(
        F.count_distinct(COMMIT_VERSION).alias("versions"))
    order = [F.col("versions").desc(), F.col("source_schema").asc(), F.col("invoice_id").asc()]
    best = per_key.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *INVOICE_KEYS,
                       "versions")


HOT_KEY_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY versions DESC, source_schema, invoice_id) AS INTEGER) AS rank,
       source_schema, invoice_id, versions
FROM (SELECT source_schema, invoice_id, count(DISTINCT _commit_version) AS versions FROM invoice_changes GROUP BY ALL)
ORDER BY versions DESC, source_schema, invoice_id LIMIT 10
"""


def duplicate_change_rows(spark: SparkSession, root: str) -> DataFrame:
    """Invoice change rows delivered more than once; the feed's rows of one key, version and change type are copies."""
    counted = feed(spark, root, "invoice_changes").groupBy(*INVOICE_KEYS, COMMIT_VERSION, CHANGE_TYPE).agg(
        F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


DUPLICATE_CHANGE_ROWS_SQL = """
SELECT source_schema, invoice_id, _commit_version, _change_type, copies FROM (
  SELECT *, count(*) AS copies FROM invoice_changes GROUP BY ALL HAVING count(*) >= 2)
"""


def late_change_report(spark: SparkSession, root: str, block_size: int = 4096) -> DataFrame:
    """Commits whose timestamp is earlier than that of some lower version of the same tenant table.

    Rows are first reduced to one per commit. The running maximum over lower versions is blocked by version
    range, so a tenant with very many commits is spread over one window partition per block: inside a block
    a window carries the maximum, and the maximum of all earlier blocks comes from one row per block."""
    parts = []
    for name in FEED_TABLES:
        commits = (read_table(spark, root, name).select("source_schema", COMMIT_VERSION, COMMIT_TIMESTAMP).distinct()
                   .withColumn("__blk", F.expr(f"{COMMIT_VERSION} div {int(block_size)}")))
        # Strictly lower versions: a range frame, so two timestamps recorded for one version never see each other.
        inside = (Window.partitionBy("source_schema", "__blk").orderBy(COMMIT_VERSION)
                  .rangeBetween(Window.unboundedPreceding, -1))
        commits = commits.withColumn("__in_block", F.max(COMMIT_TIMESTAMP).over(inside))
        earlier = Window.partitionBy("source_schema").orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
        blocks = (commits.groupBy("source_schema", "__blk").agg(F.max(COMMIT_TIMESTAMP).alias("__bmax"))
                  .withColumn("__carry", F.max("__bmax").over(earlier)).drop("__bmax"))
        prior = (commits.join(blocks, ["source_schema", "__blk"], "left")
                 .withColumn("prior_max_timestamp", F.greatest("__in_block", "__carry")))
        parts.append(prior.where(F.col(COMMIT_TIMESTAMP) < F.col("prior_max_timestamp"))
                     .select(F.lit(name).alias("feed"), "source_schema", COMMIT_VERSION, COMMIT_TIMESTAMP,
                             "prior_max_timestamp"))
    return _union(parts)


LATE_CHANGE_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS feed, source_schema, _commit_version, _commit_timestamp, prior_max_timestamp FROM (
  SELECT *, max(_commit_timestamp) OVER (PARTITION BY source_schema ORDER BY _commit_version
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_timestamp
  FROM (SELECT DISTINCT source_schema, _commit_version, _commit_timestamp FROM {t}))
WHERE _commit_timestamp < prior_max_timestamp""" for t in FEED_TABLES)


def orphan_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Live invoices pointing to a party that is not live: 'deleted' if the party ever appeared in its
    feed, else 'missing'."""
    invoices = invoice_replica(spark, root).where(F.col("party_id").isNotNull())
    orphans = invoices.join(party_replica(spark, root).select(*PARTY_KEYS), PARTY_KEYS, "left_anti")
    seen = feed(spark, root, "party_changes").select(*PARTY_KEYS).distinct().withColumn("__seen", F.lit(True))
    return (orphans.join(seen, PARTY_KEYS, "left")
            .select(*INVOICE_KEYS, "party_id",
                    F.when(F.col("__seen"), F.lit("deleted")).otherwise(F.lit("missing")).alias("reason")))


ORPHAN_FOREIGN_KEYS_SQL = f"""
WITH inv AS ({LIVE_INVOICE_REPLICA_SQL}), party AS ({party_replica_sql()})
SELECT i.source_schema, i.invoice_id, i.party_id,
       CASE WHEN EXISTS (SELECT 1 FROM party_changes c WHERE c.source_schema = i.source_schema
                         AND c.party_id = i.party_id) THEN 'deleted' ELSE 'missing' END AS reason
FROM inv i
WHERE i.party_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM party p WHERE p.source_schema = i.source_schema AND p.party_id = i.party_id)
"""


# Line-feed columns and types a replication job needs before it reads anything.
LINE_FEED_TYPES = {"source_schema": "string", "invoice_id": "bigint", "line_no": "int", CHANGE_TYPE: "string",
                   COMMIT_VERSION: "bigint", COMMIT_TIMESTAMP: "timestamp"}


def check_columns(df: DataFrame, expected: dict[str, str]) -> DataFrame:
    """Fail, from the schema alone, when a required column is missing or has another type."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    bad = [f"{c} ({types.get(c, 'missing')}, wanted {t})" for c, t in expected.items() if types.get(c) != t]
    if bad:
        raise ValueError("feed columns missing or mistyped: " + ", ".join(bad))
    return df


def quarantine_reason(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``reason`` for rows replication must not apply, first match wins: a NULL key column, an unknown
    change type, or an update image without its partner image (same key and version). NULL for clean rows."""
    w = Window.partitionBy(*keys, COMMIT_VERSION)
    has_pre = F.max((F.col(CHANGE_TYPE) == F.lit(PREIMAGE)).cast("int")).over(w) == 1
    has_post = F.max((F.col(CHANGE_TYPE) == F.lit(POSTIMAGE)).cast("int")).over(w) == 1
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    reason = (F.when(null_key, F.lit("null_key"))
              .when(~F.coalesce(F.col(CHANGE_TYPE).isin(*CHANGE_TYPES), F.lit(False)), F.lit("unknown_change_type"))
              .when((F.col(CHANGE_TYPE) == F.lit(PREIMAGE)) & ~has_post, F.lit("unpaired_image"))
              .when((F.col(CHANGE_TYPE) == F.lit(POSTIMAGE)) & ~has_pre, F.lit("unpaired_image")))
    return df.withColumn("reason", reason)


def feed_validation_run(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Validate the line feed on entry, write the quarantined rows apart and return (clean, quarantined)."""
    lines = check_columns(read_table(spark, root, "line_changes"), LINE_FEED_TYPES)
    marked = quarantine_reason(lines, FEED_KEYS["line_changes"])
    quarantined = materialize(marked.where(F.col("reason").isNotNull()).dropDuplicates(), f"{folder}/quarantine")
    clean = marked.where(F.col("reason").isNull()).drop("reason")
    return clean, quarantined


def feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined line change rows with their reason (each distinct row once)."""
    _, quarantined = feed_validation_run(spark, root, run_folder(spark, "feed_validation"))
    return quarantined


FEED_VALIDATION_SQL = """
WITH m AS (
  SELECT *,
    bool_or(_change_type = 'update_preimage') OVER (PARTITION BY source_schema, invoice_id, line_no, _commit_version) AS has_pre,
    bool_or(_change_type = 'update_postimage') OVER (PARTITION BY source_schema, invoice_id, line_no, _commit_version) AS has_post
  FROM line_changes)
SELECT DISTINCT * EXCLUDE (has_pre, has_post, reason), reason FROM (
  SELECT *, CASE WHEN source_schema IS NULL OR invoice_id IS NULL OR line_no IS NULL THEN 'null_key'
                 WHEN _change_type IS NULL OR _change_type NOT IN ('insert', 'update_preimage', 'update_postimage', 'delete')
                   THEN 'unknown_change_type'
                 WHEN _change_type = 'update_preimage' AND NOT has_post THEN 'unpaired_image'
                 WHEN _change_type = 'update_postimage' AND NOT has_pre THEN 'unpaired_image' END AS reason
  FROM m)
WHERE reason IS NOT NULL
"""


def approx_distinct_keys(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per feed and tenant (HyperLogLog++, relative standard deviation ``rsd``);
    rows with a NULL key column are ignored."""
    parts = []
    for name in FEED_TABLES:
        keys = FEED_KEYS[name]
        rows = read_table(spark, root, name)
        ok = F.lit(True)
        for k in keys:
            ok = ok & F.col(k).isNotNull()
        parts.append(rows.where(ok).groupBy(F.lit(name).alias("feed"), "source_schema").agg(
            F.approx_count_distinct(F.struct(*keys[1:]), rsd).cast("double").alias("approx_keys")))
    return _union(parts)


def replica_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and table, how far replication has come in the feed, and how many commits wait.

    Only batches recorded as committed count. Change rows are reduced to one per commit before anything is joined.
    """
    commits = _union([read_table(spark, root, name).groupBy("source_schema", F.lit(table).alias("table_name"), COMMIT_VERSION)
                      .agg(F.max(COMMIT_TIMESTAMP).alias("at")) for table, name in FEEDS.items()])
    reached = (read_table(spark, root, "stream_batches").where("state = 'committed'")
               .groupBy("source_schema", "table_name").agg(F.max("end_version").alias("position")))
    applied = F.coalesce(F.col(COMMIT_VERSION) <= F.col("position"), F.lit(False))
    return commits.join(reached, ["source_schema", "table_name"], "left").groupBy("source_schema", "table_name").agg(
        F.max(F.when(applied, F.col(COMMIT_VERSION))).alias("applied_version"), F.max(COMMIT_VERSION).alias("feed_version"),
        F.max(F.when(applied, F.col("at"))).alias("applied_commit_at"), F.max("at").alias("feed_commit_at"),
        F.count_if(~applied).alias("pending_commits"))


REPLICA_FRESHNESS_SQL = " UNION ALL ".join(f"""
SELECT source_schema, '{table}' AS table_name, max(_commit_version) FILTER (_commit_version <= p) AS applied_version,
       max(_commit_version) AS feed_version, max(_commit_timestamp) FILTER (_commit_version <= p) AS applied_commit_at,
       max(_commit_timestamp) AS feed_commit_at,
       count(DISTINCT _commit_version) FILTER (p IS NULL OR _commit_version > p) AS pending_commits
FROM {name} LEFT JOIN (SELECT source_schema, max(end_version) AS p FROM stream_batches
                       WHERE state = 'committed' AND table_name = '{table}' GROUP BY ALL) USING (source_schema)
GROUP BY source_schema""" for table, name in FEEDS.items())


def lost_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Invoice changes that do not fit what the key's previous change left, a sign that changes in between were lost.

    A key's first change is not judged, since the row may be older than the feed. Soft-deleted rows still exist.
    """
    state = F.struct(F.col(COMMIT_VERSION).alias("version"), F.col(CHANGE_TYPE).alias("kind"), F.struct(*INVOICE_PAYLOAD).alias("row"))
    changes = with_previous(feed(spark, root, "invoice_changes"), INVOICE_KEYS, state, images=True)
    kind, gone = F.col("state.kind"), F.col("previous.kind") == F.lit(DELETE)
    old = F.when(kind == F.lit(DELETE), F.col("state.row")).otherwise(F.col("before.row"))
    reason = (F.when(kind == F.lit(INSERT), F.when(~gone, F.lit("insert_over_row")))
              .when(gone, F.lit("change_without_row"))
              .when(old.isNotNull() & ~old.eqNullSafe(F.col("previous.row")), F.lit("old_values_differ")))
    return (changes.where("previous IS NOT NULL").withColumn("reason", reason).where("reason IS NOT NULL")
            .select(*INVOICE_KEYS, COMMIT_VERSION, F.col("previous.version").alias("previous_version"), "reason"))


_ROW = "{" + ", ".join(f"'{c}': {c}" for c in INVOICE_PAYLOAD) + "}"
LOST_CHANGE_AUDIT_SQL = f"""
WITH c AS (SELECT DISTINCT ON (source_schema, invoice_id, _commit_version) source_schema, invoice_id, _commit_version,
                  _change_type AS kind, {_ROW} AS own FROM invoice_changes WHERE _change_type <> 'update_preimage'),
images AS (SELECT DISTINCT ON (source_schema, invoice_id, _commit_version) source_schema, invoice_id, _commit_version,
                  {_ROW} AS image FROM invoice_changes WHERE _change_type = 'update_preimage'),
l AS (SELECT *, lag(_commit_version) OVER w AS previous_version, lag(kind) OVER w AS was, lag(own) OVER w AS kept
      FROM c LEFT JOIN images USING (source_schema, invoice_id, _commit_version)
      WINDOW w AS (PARTITION BY source_schema, invoice_id ORDER BY _commit_version))
SELECT source_schema, invoice_id, _commit_version, previous_version, reason FROM (
  SELECT *, CASE WHEN kind = 'insert' THEN CASE WHEN was <> 'delete' THEN 'insert_over_row' END
                 WHEN was = 'delete' THEN 'change_without_row'
                 WHEN kind = 'delete' AND own IS DISTINCT FROM kept THEN 'old_values_differ'
                 WHEN kind <> 'delete' AND image IS NOT NULL AND image IS DISTINCT FROM kept THEN 'old_values_differ' END AS reason
  FROM l WHERE previous_version IS NOT NULL)
WHERE reason IS NOT NULL
"""
