"""Jobs across layers: what a bronze merge did per tenant, and raw-to-gold chaining where each layer is
fed by the change rows the previous layer's merge emitted (no storage-level change capture needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.flags import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DELETE, INSERT, POSTIMAGE
from strata.operators.history import scd2
from strata.operators.replicate import plan_apply, prepare_changes
from strata.plans.billing import (
    INVOICE_COLUMNS,
    INVOICE_KEYS,
    committed_from,
    feed,
    invoice_replica,
    month_batch,
    utc,
)
from strata.plans.bronze import MERGE_CHANGE_FEED_SQL
from strata.plans.gold import INVOICE_HISTORY_COLUMNS
from strata.session import run_folder
from strata.streaming.sink import materialize


def merge_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, how many rows the apply-changes batch from 2026-04-01 inserted, updated and deleted,
    counted from the merge's own change rows."""
    cut = utc(2026, 4, 1)
    target = invoice_replica(spark, root, before=cut)
    batch = committed_from(feed(spark, root, "invoice_changes"), cut)
    changes = plan_apply(target, prepare_changes(batch, INVOICE_KEYS), INVOICE_KEYS).changes()
    ct = F.col(CHANGE_TYPE)
    return changes.groupBy("source_schema").agg(
        F.count_if(ct == F.lit(INSERT)).cast("bigint").alias("inserted"),
        F.count_if(ct == F.lit(POSTIMAGE)).cast("bigint").alias("updated"),
        F.count_if(ct == F.lit(DELETE)).cast("bigint").alias("deleted"))


MERGE_ACTIVITY_SQL = f"""
SELECT source_schema,
       CAST(count(*) FILTER (WHERE _change_type = 'insert') AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE _change_type = 'update_postimage') AS BIGINT) AS updated,
       CAST(count(*) FILTER (WHERE _change_type = 'delete') AS BIGINT) AS deleted
FROM ({MERGE_CHANGE_FEED_SQL}) GROUP BY 1
"""


def raw_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bronze merges whose emitted change rows form the bronze feed, and the gold history built from
    that feed: versions are the monthly batches, stamped with each batch's closing moment. The open versions
    equal the bronze replica after the last month."""
    folder = run_folder(spark, "raw_to_gold")
    source = feed(spark, root, "invoice_changes")
    replica = None
    emitted = []
    for m in range(1, 7):
        hi = utc(2026 + m // 12, m % 12 + 1, 1)
        prepared = prepare_changes(source.where(month_batch() == m), INVOICE_KEYS)
        if replica is None:
            replica = prepared.where(~F.col("__deleting")).drop("__deleting").limit(0)
        plan = plan_apply(replica, prepared, INVOICE_KEYS)
        rows = plan.changes().withColumns({COMMIT_VERSION: F.lit(m).cast("bigint"), COMMIT_TIMESTAMP: hi})
        emitted.append(materialize(rows, f"{folder}/bronze_feed/{m}"))
        replica = materialize(plan.result(), f"{folder}/bronze/{m}")
    bronze_feed = emitted[0]
    for e in emitted[1:]:
        bronze_feed = bronze_feed.unionByName(e)
    history = scd2(bronze_feed.select(*INVOICE_COLUMNS, "_operation", CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP),
                   INVOICE_KEYS, F.col(CHANGE_TYPE) == F.lit(DELETE),
                   except_columns=(CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP, "_operation"))
    return history.select(*[c for c in INVOICE_HISTORY_COLUMNS if c in history.columns])
