"""Reports over the whole invoice history: month ends, what parties owed at any moment, and how statuses change."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.flags import COMMIT_TIMESTAMP, SOFT_DELETE, deleting
from strata.operators.history import with_previous, with_validity
from strata.plans.billing import INVOICE_KEYS, feed, utc, utc_date
from strata.plans.bronze import INVOICE_DELETES_SQL, LIVE_INVOICE_REPLICA_SQL

UNPAID = ("open", "sent", "overdue", "disputed")


def _status() -> Column:
    return F.lower(F.trim("status"))


def _currency() -> Column:
    return F.upper(F.trim("currency"))


def month_end_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Live invoices and their total per tenant, status and currency at the end of each month, January to June 2026 (UTC).

    An invoice counts at every month end in the state it then had, also when nothing changed in that month.
    """
    states = with_validity(feed(spark, root, "invoice_changes"), INVOICE_KEYS).where(~deleting(SOFT_DELETE))
    ends = F.array(*[F.struct(F.lit(date(2026, m, calendar.monthrange(2026, m)[1])).alias("day"), utc(2026, m + 1, 1).alias("next"))
                     for m in range(1, 7)])
    standing = F.filter(ends, lambda end: (F.col(COMMIT_TIMESTAMP) < end["next"])
                        & (F.col("valid_until").isNull() | (F.col("valid_until") >= end["next"])))
    return (states.select("source_schema", F.explode(standing).alias("end"), _status().alias("status"),
                          _currency().alias("currency"), "amount")
            .groupBy("source_schema", F.col("end.day").alias("month_end"), "status", "currency")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast("decimal(28,2)").alias("total_amount")))


MONTH_END_INVOICES_SQL = " UNION ALL ".join(f"""
SELECT source_schema, DATE '2026-{m + 1:02}-01' - 1 AS month_end, lower(trim(status)) AS status,
       upper(trim(currency)) AS currency, count(*) AS invoices, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM ({LIVE_INVOICE_REPLICA_SQL.replace("FROM invoice_changes WHERE", f"""FROM invoice_changes
      WHERE _commit_timestamp < TIMESTAMPTZ '2026-{m + 1:02}-01 00:00:00+00' AND""")}) GROUP BY ALL""" for m in range(1, 7))


def party_balance_history(spark: SparkSession, root: str) -> DataFrame:
    """Number and total of each party's unpaid invoices per currency, one row per interval in which both stay the same.

    Every unpaid state of an invoice enters its party's balance when it begins and leaves it when it ends. These steps
    are added up over time, day by day, so that a party with very many invoices is spread over many tasks.
    """
    states = with_validity(feed(spark, root, "invoice_changes"), INVOICE_KEYS).where(
        ~deleting(SOFT_DELETE) & _status().isin(*UNPAID) & F.col("party_id").isNotNull())
    amount = F.coalesce("amount", F.lit(0))

    def step(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(sign).alias("invoices"), (amount * sign).cast("decimal(28,2)").alias("balance"))

    group = ["source_schema", "party_id", "code", "named"]  # a NULL currency is a group of its own
    steps = (states.select("source_schema", "party_id", F.coalesce(_currency(), F.lit("")).alias("code"),
                           F.col("currency").isNotNull().alias("named"),
                           F.explode(F.array(step(COMMIT_TIMESTAMP, 1), step("valid_until", -1))).alias("step"))
             .where("step.at IS NOT NULL").groupBy(*group, F.col("step.at").alias("at"))
             .agg(F.sum("step.invoices").alias("invoices"), F.sum("step.balance").cast("decimal(28,2)").alias("balance"))
             .where("invoices != 0 OR balance != 0").withColumn("day", utc_date(F.col("at"))))
    days = steps.groupBy(*group, "day").agg(F.sum("invoices").alias("i"), F.sum("balance").alias("b"), F.min("at").alias("first"))
    by_day = Window.partitionBy(*group).orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*group, "day", F.sum("i").over(earlier).alias("i"), F.sum("b").over(earlier).alias("b"),
                       F.lead("first").over(by_day).alias("next_day"))
    within = Window.partitionBy(*group, "day").orderBy("at")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = steps.select(*group, "day", "at", F.sum("invoices").over(so_far).alias("invoices"),
                           F.sum("balance").over(so_far).alias("balance"), F.lead("at").over(within).alias("next"))
    return (running.join(days, [*group, "day"])
            .select("source_schema", "party_id", F.when(F.col("named"), F.col("code")).alias("currency"),
                    F.col("at").alias("valid_from"), F.coalesce("next", "next_day").alias("valid_to"),
                    (F.col("invoices") + F.coalesce("i", F.lit(0))).alias("invoices"),
                    (F.col("balance") + F.coalesce("b", F.lit(0))).cast("decimal(28,2)").alias("balance"))
            .where("invoices > 0"))


# Every group's balance is counted afresh at each moment at which it may change.
PARTY_BALANCE_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT ON (source_schema, invoice_id, _commit_version) *, _commit_timestamp AS f FROM invoice_changes
           WHERE _change_type IN ('insert', 'update_postimage', 'delete')),
i AS (SELECT c.*, (SELECT min(h.f) FROM c h WHERE h.source_schema = c.source_schema AND h.invoice_id = c.invoice_id
                   AND h._commit_version > c._commit_version) AS u FROM c),
unpaid AS (SELECT source_schema, party_id, upper(trim(currency)) AS currency, coalesce(amount, 0) AS amount, f, u FROM i
           WHERE lower(trim(status)) IN {UNPAID} AND party_id IS NOT NULL AND NOT {INVOICE_DELETES_SQL} AND (u IS NULL OR f < u)),
moments AS (SELECT source_schema, party_id, currency, f AS t FROM unpaid
            UNION SELECT source_schema, party_id, currency, u FROM unpaid WHERE u IS NOT NULL),
counted AS (SELECT m.source_schema, m.party_id, m.currency, m.t, count(p.f) AS invoices, coalesce(sum(p.amount), 0) AS balance
            FROM moments m LEFT JOIN unpaid p ON p.source_schema = m.source_schema AND p.party_id = m.party_id
                 AND p.currency IS NOT DISTINCT FROM m.currency AND p.f <= m.t AND (p.u IS NULL OR m.t < p.u) GROUP BY ALL),
changed AS (SELECT * FROM counted QUALIFY (invoices, balance) IS DISTINCT FROM
            (lag(invoices) OVER (PARTITION BY source_schema, party_id, currency ORDER BY t),
             lag(balance) OVER (PARTITION BY source_schema, party_id, currency ORDER BY t)))
SELECT * FROM (
  SELECT source_schema, party_id, currency, t AS valid_from,
         lead(t) OVER (PARTITION BY source_schema, party_id, currency ORDER BY t) AS valid_to, invoices,
         CAST(balance AS DECIMAL(28,2)) AS balance FROM changed) WHERE invoices > 0
"""


def invoice_status_flow(spark: SparkSession, root: str) -> DataFrame:
    """How often invoices moved from one status to another per tenant, and how many hours they had then been in the first.

    Updates that keep the status belong to one stay. A delete ends a stay without a transition.
    """
    state = F.struct(deleting(SOFT_DELETE).alias("gone"), _status().alias("status"), F.col(COMMIT_TIMESTAMP).alias("at"))
    changes = with_previous(feed(spark, root, "invoice_changes"), INVOICE_KEYS, state)
    same = (F.col("state.gone") == F.col("previous.gone")) & F.col("state.status").eqNullSafe(F.col("previous.status"))
    stays = changes.where(F.col("previous").isNull() | ~same).drop("previous")
    moves = with_previous(stays, INVOICE_KEYS, F.col("state")).where(
        "NOT state.gone AND NOT previous.gone AND NOT state.status <=> previous.status")
    hours = (F.unix_micros("state.at") - F.unix_micros("previous.at")) / F.lit(3_600_000_000)
    return moves.groupBy("source_schema", F.col("previous.status").alias("from_status"), F.col("state.status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.avg(hours).alias("avg_hours"))


INVOICE_STATUS_FLOW_SQL = f"""
WITH c AS (SELECT DISTINCT ON (source_schema, invoice_id, _commit_version) source_schema, invoice_id, _commit_version AS v,
                  _commit_timestamp AS t, lower(trim(status)) AS s, {INVOICE_DELETES_SQL} AS gone
           FROM invoice_changes WHERE _change_type <> 'update_preimage'),
starts AS (SELECT * FROM c WINDOW w AS (PARTITION BY source_schema, invoice_id ORDER BY v)
           QUALIFY gone OR coalesce(lag(gone) OVER w, true) OR s IS DISTINCT FROM lag(s) OVER w),
moves AS (SELECT source_schema, gone, s AS to_status, lag(s) OVER w AS from_status, lag(gone) OVER w AS was_gone,
                 epoch_us(t) - epoch_us(lag(t) OVER w) AS us
          FROM starts WINDOW w AS (PARTITION BY source_schema, invoice_id ORDER BY v))
SELECT source_schema, from_status, to_status, count(*) AS transitions, avg(us / 3600000000) AS avg_hours
FROM moves WHERE NOT gone AND NOT was_gone GROUP BY ALL
"""
