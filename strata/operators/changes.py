"""Operators over change feeds: deduplication to the latest change per key, operation codes, earliest
pre-images, vanished values and snapshot differences.

Latest-per-key is a ``row_number() == 1`` filter. Catalyst plans it as a partial ``WindowGroupLimit`` before
the shuffle and a final one after, so a key that holds a large share of the feed is cut to one row per map
task before it is shuffled: a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.flags import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    OPERATION,
    POSTIMAGE,
    PREIMAGE,
    SOFT_DELETE,
    SYNCED,
    deleting,
    operation_code,
)
from strata.sources.feeds import drop_preimages

_RANK = "__rank"
_ORDERABLE = (T.StringType, T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (put the winning direction in the ordering)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def change_order(df: DataFrame, version: str = COMMIT_VERSION, settle_ties: bool = False) -> list[Column]:
    """Newest change first: highest version; within a version an insert or post-image beats a delete.

    The remaining terms only make the choice between rows of one version deterministic; timestamps never
    decide between versions. ``settle_ties`` adds every other column, for feeds that may hold different rows
    for one key, version and change type; it costs column pruning, so feeds whose such rows are copies
    leave it off.
    """
    order = [F.col(version).desc(), F.coalesce(F.col(CHANGE_TYPE) == F.lit(DELETE), F.lit(False)).asc(),
             F.col(CHANGE_TYPE).desc()]
    if SYNCED in df.columns:
        order.append(F.col(SYNCED).desc())
    if settle_ties:
        order += [F.col(f.name).desc() for f in df.schema.fields
                  if f.name not in (version, CHANGE_TYPE, SYNCED) and isinstance(f.dataType, _ORDERABLE)]
    return order


def latest_change(feed: DataFrame, keys: Sequence[str], version: str = COMMIT_VERSION,
                  settle_ties: bool = False) -> DataFrame:
    """Each key's most recent change, ignoring pre-images; deleting changes are kept."""
    rows = drop_preimages(feed)
    return latest_per_key(rows, keys, change_order(rows, version, settle_ties))


def latest_by_column(feed: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Each key's row with the greatest ``column`` (NULL ranks lowest); ties go to the higher version,
    then to a row that does not delete."""
    rows = drop_preimages(feed)
    order = [F.col(column).desc_nulls_last()] + change_order(rows)
    return latest_per_key(rows, keys, order)


def classify(changes: DataFrame, flag: str | None = SOFT_DELETE, into: str = OPERATION) -> DataFrame:
    """Add the one-letter operation code (I, U or D) of each change."""
    if flag is not None and flag not in changes.columns:
        flag = None
    return changes.withColumn(into, operation_code(flag))


def silver_operation(changes: DataFrame, flag: str | None = SOFT_DELETE, into: str = OPERATION) -> DataFrame:
    """The operation as silver layers carry it: the long change type, or 'delete' when the change deletes
    (a hard delete or a set soft-delete flag)."""
    if flag is not None and flag not in changes.columns:
        flag = None
    return changes.withColumn(into, F.when(deleting(flag), F.lit(DELETE)).otherwise(F.col(CHANGE_TYPE)))


def earliest_preimage(feed: DataFrame, keys: Sequence[str], version: str = COMMIT_VERSION) -> DataFrame:
    """Each key's state before its first update in the feed: the pre-image with the lowest version."""
    pre = feed.where(F.col(CHANGE_TYPE) == F.lit(PREIMAGE))
    order = [F.col(version).asc()]
    if SYNCED in pre.columns:
        order.append(F.col(SYNCED).asc())
    return latest_per_key(pre, keys, order)


def vanished_values(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct value combinations seen in some pre-image but in no post-image, such as a changed foreign key.

    ``EXCEPT`` compares NULLs as equal, so a NULL that was replaced vanishes too.
    """
    pre = feed.where(F.col(CHANGE_TYPE) == F.lit(PREIMAGE)).select(*columns)
    post = feed.where(F.col(CHANGE_TYPE) == F.lit(POSTIMAGE)).select(*columns)
    return pre.subtract(post)


def diff(old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str],
         change_type: str = CHANGE_TYPE) -> DataFrame:
    """Change rows that turn ``old`` into ``new`` (both unique on ``keys``).

    Keys only in new give an insert, only in old a delete (old values); keys in both whose ``columns``
    differ (NULL equals NULL) give a pre-image and a post-image. Equal rows give nothing.
    """
    payload = [c for c in columns if c not in keys]
    o = old.select(*keys, F.struct(*payload).alias("__old"))
    n = new.select(*keys, F.struct(*payload).alias("__new"))
    joined = o.join(n, list(keys), "full_outer")
    same = F.lit(True)
    for c in payload:
        same = same & F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}"))

    def image(side: str, kind: str) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in payload], F.lit(kind).alias(change_type))

    rows = (F.when(F.col("__old").isNull(), F.array(image("__new", INSERT)))
            .when(F.col("__new").isNull(), F.array(image("__old", DELETE)))
            .when(~same, F.array(image("__old", PREIMAGE), image("__new", POSTIMAGE))))
    return (joined.select(*keys, F.explode(rows).alias("__row"))
            .select(*keys, *[F.col(f"__row.{c}").alias(c) for c in payload], F.col(f"__row.{change_type}")))
