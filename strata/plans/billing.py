"""Tables, keys and shared building blocks of the billing product's change data.

The product runs one database schema per tenant. Each feed table holds the change feed of one source table
for all tenants, ``source_schema`` naming the tenant; ids restart in every tenant, so the tenant is always
part of the key. Everything here is lazy; nothing is read until a job runs an action.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.flags import COMMIT_TIMESTAMP, SOFT_DELETE
from strata.operators.replicate import replicate
from strata.sources.feeds import validate_feed
from strata.sources.tables import read_table, table_path
from strata.streaming.streams import replicate_stream

INVOICE_KEYS = ["source_schema", "invoice_id"]
PARTY_KEYS = ["source_schema", "party_id"]
LINE_KEYS = ["source_schema", "invoice_id", "line_no"]

INVOICE_PAYLOAD = ["party_id", "status", "currency", "amount", "issued_at", "due_date", "notes", "updated_at"]
PARTY_PAYLOAD = ["party_name", "tax_code", "segment", "city", "country_code", "email", "credit_limit"]
LINE_PAYLOAD = ["sku", "description", "qty", "unit_price", "discount_pct"]

INVOICE_COLUMNS = INVOICE_KEYS + INVOICE_PAYLOAD
LINE_COLUMNS = LINE_KEYS + LINE_PAYLOAD

# The line feed gives no guarantee that rows equal in key, version and change type are copies, so line
# jobs settle such ties on every column.
SETTLE_LINE_TIES = True

# Feed table of each replicated source table.
FEEDS = {"invoice": "invoice_changes", "party": "party_changes", "invoice_line": "line_changes"}
FEED_KEYS = {"invoice_changes": INVOICE_KEYS, "party_changes": PARTY_KEYS, "line_changes": LINE_KEYS}


def utc(year: int, month: int, day: int) -> Column:
    """A timestamp literal at midnight UTC."""
    return F.lit(datetime(year, month, day, tzinfo=timezone.utc))


def run_clock() -> Column:
    """The run's clock: one value for every row a query writes."""
    return F.current_timestamp()


def started_now() -> Column:
    """The present time as a constant, for runs that write in several steps."""
    return F.lit(datetime.now(timezone.utc))


def feed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A feed table, validated on entry against its key."""
    return validate_feed(read_table(spark, root, table), FEED_KEYS[table])


def has_key(keys: list[str]) -> Column:
    """Whether all key columns are present; a row with a NULL key column cannot be applied."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def utc_date(moment: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def month_batch(column: str = COMMIT_TIMESTAMP) -> Column:
    """Monthly batch number 1 (January) to 6 (June) of 2026, by UTC commit time; commits skewed before the
    period count as January and any after it as June, so the six batches cover the whole feed."""
    ts = utc_date(F.col(column))
    return (F.when(F.year(ts) < 2026, F.lit(1)).when(F.year(ts) > 2026, F.lit(6))
            .otherwise(F.least(F.greatest(F.month(ts), F.lit(1)), F.lit(6))))


def committed_before(df: DataFrame, moment: Column) -> DataFrame:
    return df.where(F.col(COMMIT_TIMESTAMP) < moment)


def committed_from(df: DataFrame, moment: Column) -> DataFrame:
    return df.where(F.col(COMMIT_TIMESTAMP) >= moment)


def invoice_replica(spark: SparkSession, root: str, before: Column | None = None,
                    stamp: Column | None = None) -> DataFrame:
    """Live bronze replica of every tenant's invoice table (optionally of commits before ``before``)."""
    f = feed(spark, root, "invoice_changes")
    if before is not None:
        f = committed_before(f, before)
    return replicate(f, INVOICE_KEYS, SOFT_DELETE, stamp=stamp)


def party_replica(spark: SparkSession, root: str, before: Column | None = None,
                  stamp: Column | None = None) -> DataFrame:
    """Live bronze replica of every tenant's party table."""
    f = feed(spark, root, "party_changes")
    if before is not None:
        f = committed_before(f, before)
    return replicate(f, PARTY_KEYS, SOFT_DELETE, stamp=stamp)


def line_feed(spark: SparkSession, root: str) -> DataFrame:
    """The invoice-line feed without rows whose key has a NULL column (they are never applied)."""
    return feed(spark, root, "line_changes").where(has_key(LINE_KEYS))


def bronze_table(spark: SparkSession, root: str, table: str, folder: str, keys: list[str] | None = None,
                 where: Column | None = None, name: str | None = None, stamp: Column | None = None) -> DataFrame:
    """Replicate a feed table into ``folder`` by a stream that catches up and stops, and return the replica.

    Each tenant has a bronze table of its own below ``<folder>/<name>``. A later run with the same folder goes on from
    the stream's checkpoint. ``where`` limits the changes taken.
    """
    keys, name, source = keys or FEED_KEYS[table], name or table, feed(spark, root, table)
    wanted = has_key(keys) if where is None else has_key(keys) & where
    replica = replicate_stream(spark, table_path(root, table), source.schema, keys, f"{folder}/{name}",
                               f"{folder}/{name}-progress", tenant_column="source_schema", where=wanted,
                               settle_ties=table == "line_changes", stamp=started_now() if stamp is None else stamp).read()
    return replica if replica is not None else replicate(source.limit(0), keys, stamp=run_clock())


def live_raw(raw: DataFrame, flag: str = SOFT_DELETE) -> DataFrame:
    """Raw rows live at the source: flag 0, false or NULL."""
    return raw.where(~F.coalesce(F.col(flag).cast("boolean"), F.lit(False)))
