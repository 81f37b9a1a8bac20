"""Type-2 history ("SCD2"): one row per version of each key with its validity interval.

Each change that opens a version starts it at its commit time and closes the key's open version then; a
deleting change closes without opening. The end of a version is the time of the key's next change in version
order, NULL for the open version. Commit times need not rise with versions, so an interval may end before it
starts; versions are never re-ordered by time.

Skew: a key rewritten in most commits can hold a large share of a feed. A plain ``lead`` over a window
partitioned by key would put all of that key's rows in one task. ``with_next`` instead windows over
(key, version block): each block holds at most ``block_size`` versions of one key, and only one small row per
block (its first change) crosses blocks, through a second window over blocks. The two are joined back on
(key, block), so no task ever holds more than one block of one key plus the block heads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.flags import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    FEED_CONTROL_COLUMNS,
    PREIMAGE,
)
from strata.operators.changes import change_order
from strata.operators.keys import issue_numbers
from strata.sources.feeds import drop_preimages

START_AT = "__START_AT"
END_AT = "__END_AT"
START_VERSION = "__START_VERSION"
SK = "sk"

DEFAULT_BLOCK = 1 << 16
ROWS_PER_TASK = 100_000
_BLK = "__blk"
_TB = "__tb"
_DEL = "__deleting"
_NEW = "__new"
_CHANGED = "__changed"


def _blocked(df: DataFrame, keys: Sequence[str], version: str, block_size: int) -> DataFrame:
    """Add the version block and hash-partition on (key, block): every later step of a sequence reuses this
    one shuffle, and a hot key is spread over as many tasks as it has blocks."""
    return df.withColumn(_BLK, F.expr(f"`{version}` div {int(block_size)}")).repartition(*keys, _BLK)


def _next_in_blocks(blocked: DataFrame, keys: Sequence[str], version: str, tiebreak: str, value: str,
                    into: str, few_blocks: bool = False) -> DataFrame:
    """With ``few_blocks`` only some keys have version blocks (the others NULL), and their heads are broadcast."""
    w = Window.partitionBy(*keys, _BLK).orderBy(F.col(version), F.col(tiebreak))
    inner = (blocked.withColumn("__has_next", F.lead(F.lit(True)).over(w))
             .withColumn("__next_in_block", F.lead(F.col(value)).over(w))
             .withColumn("__first_in_block", F.lag(F.lit(True)).over(w).isNull()))
    # The first value of a key's next block, for the few keys that have several. Plain equality lets the join use the
    # partitioning that the rows have, so wide rows are shuffled once.
    split = inner.where(F.col(_BLK).isNotNull()) if few_blocks else inner
    heads = split.where(F.col("__first_in_block")).select(*keys, _BLK, F.col(value).alias("__head"))
    by_block = Window.partitionBy(*keys).orderBy(_BLK)
    heads = heads.withColumns({"__next_head": F.lead("__head").over(by_block), "__more": F.lead(F.lit(True)).over(by_block)})
    heads = heads.where(F.col("__more")).select(
        *[F.col(k).alias(f"__h_{k}") for k in keys], F.col(_BLK).alias("__h_blk"), "__next_head")
    cond = [inner[k] == heads[f"__h_{k}"] for k in keys] + [inner[_BLK] == heads["__h_blk"]]
    joined = inner.join(F.broadcast(heads) if few_blocks else heads, cond, "left")
    nxt = F.when(F.col("__has_next").isNotNull(), F.col("__next_in_block")).otherwise(F.col("__next_head"))
    return joined.withColumn(into, nxt).drop(*[f"__h_{k}" for k in keys], "__h_blk", "__next_head",
                                             "__has_next", "__next_in_block", "__first_in_block", _BLK)


def with_next(df: DataFrame, keys: Sequence[str], version: str, tiebreak: str, value: str, into: str,
              block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``into``: ``value`` of the next row of the same key in (``version``, ``tiebreak``) order, NULL for a
    key's last row. Rows must be unique on (keys, version, tiebreak). Skew-safe (see module notes)."""
    keys = list(keys)
    return _next_in_blocks(_blocked(df, keys, version, block_size), keys, version, tiebreak, value, into)


def history_rows(changes: DataFrame) -> DataFrame:
    """The change rows a history is built from: no pre-images, and exact repeats once.

    Rows equal in key, version and change type are copies of one change, so one of them is kept.
    """
    return drop_preimages(changes)


def _copy_order(changes: DataFrame) -> list[Column]:
    """Which of several rows for one change counts: the first in this order."""
    synced = [F.col("_fivetran_synced").desc()] if "_fivetran_synced" in changes.columns else []
    return [F.col(CHANGE_TYPE).desc(), *synced]


def change_sequence(changes: DataFrame, keys: Sequence[str], deletes: Column,
                    version: str = COMMIT_VERSION, time: str = COMMIT_TIMESTAMP,
                    block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Every change row of a history (pre-images and copies removed) with ``__deleting`` and ``__END_AT``, the
    commit time of the key's next change in version order."""
    keys = list(keys)
    rows = history_rows(changes).withColumn(_DEL, F.coalesce(deletes, F.lit(False)))
    # Within one version a deleting change comes before an opening one (an insert beats a delete).
    rows = rows.withColumn(_TB, F.when(F.col(_DEL), F.lit(0)).otherwise(F.lit(1)))
    # Exact copies share key, version and change type: keep one per (key, version, delete-or-not), the
    # change type breaking the rare tie between an insert and a post-image. The window runs inside the
    # (key, block) partitioning, so the copies are dropped without a shuffle of their own.
    blocked = _blocked(rows, keys, version, block_size)
    one = Window.partitionBy(*keys, _BLK, version, _TB).orderBy(*_copy_order(blocked))
    blocked = blocked.withColumn("__copy", F.row_number().over(one)).where(F.col("__copy") == 1).drop("__copy")
    return _next_in_blocks(blocked, keys, version, _TB, time, END_AT)


def build_versions(changes: DataFrame, keys: Sequence[str], deletes: Column,
                   version: str = COMMIT_VERSION, time: str = COMMIT_TIMESTAMP,
                   except_columns: Sequence[str] = FEED_CONTROL_COLUMNS,
                   block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Versions without surrogate keys: payload columns of each opening change plus ``__START_AT``,
    ``__END_AT`` and ``__START_VERSION``. ``deletes`` tells which changes close without opening."""
    rows = change_sequence(changes, keys, deletes, version, time, block_size)
    opened = rows.where(~F.col(_DEL))
    payload = [c for c in changes.columns if c not in set(except_columns) and c not in (version, time)]
    return opened.select(*payload, F.col(time).alias(START_AT), F.col(END_AT),
                         F.col(version).alias(START_VERSION))


def scd2(changes: DataFrame, keys: Sequence[str], deletes: Column, version: str = COMMIT_VERSION,
         time: str = COMMIT_TIMESTAMP, except_columns: Sequence[str] = FEED_CONTROL_COLUMNS,
         sk_start_after: int = 0, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Full type-2 history of a feed with a distinct surrogate ``sk`` (>= 1) per version."""
    versions = build_versions(changes, keys, deletes, version, time, except_columns, block_size)
    numbered, _ = issue_numbers(versions, sk_start_after, SK)
    return numbered.select(SK, *versions.columns)


def carry_surrogates(versions: DataFrame, previous: DataFrame | None, keys: Sequence[str], issued: int) -> tuple[DataFrame, int]:
    """Number rebuilt versions: one that ``previous`` holds keeps its ``sk``, the others get numbers above ``issued``.

    Returns the versions, ``sk`` first, and the new high-water mark.
    """
    if previous is None:
        carried = versions.withColumn(SK, F.lit(None).cast("bigint"))
    else:
        by = [*keys, START_VERSION]
        old = previous.select(*[F.col(c).alias(f"__old_{c}") for c in (*by, SK)])
        carried = (versions.join(old, [versions[c] == old[f"__old_{c}"] for c in by], "left")
                   .select(*versions.columns, F.col(f"__old_{SK}").alias(SK)))
    numbered, issued = issue_numbers(carried, issued, SK)
    return numbered.select(SK, *versions.columns), issued


def scd2_apply_batch(history: DataFrame | None, log: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                     deletes: Column, high_water: int, version: str = COMMIT_VERSION,
                     time: str = COMMIT_TIMESTAMP, except_columns: Sequence[str] = FEED_CONTROL_COLUMNS,
                     block_size: int = DEFAULT_BLOCK, changed_only: bool = False) -> tuple[DataFrame, DataFrame, int]:
    """Fold one batch of changes into a history.

    ``log`` holds every change applied so far (deletes included) with its ``sk`` and ``__END_AT``, so a change finds its
    place among its key's others whatever the order batches arrive in; a delete that arrives before its insert still
    closes the right version. Only the batch's changes and those right before them get a new end, and a version that
    existed before keeps its ``sk``; new ones get numbers above ``high_water``. Returns the new history, which is the log
    without deletes, the new log and the new high-water mark. Callers materialize the log between batches to cut lineage.

    ``history`` is needed only with a log of plain changes: it then tells the numbers of their versions.

    With ``changed_only`` the new log holds only what the batch changed: its own changes, marked in ``__new``, and earlier
    ones that got another end. ``log`` may then lack columns that place no change, and the earlier ones come without them.

    Rows are shuffled once, by ranges of the keys, and come out in that order. Only keys with more than ``block_size``
    changes are split into version blocks.
    """
    keys = list(keys)
    rows = history_rows(batch).withColumn(SK, F.lit(None).cast("bigint"))
    if log is not None and SK not in log.columns:
        rows, log = _with_surrogates(history_rows(log), history, keys, version).unionByName(rows), None
    rows, issued = issue_numbers(rows, high_water, SK)
    rows = rows.withColumns({END_AT: F.lit(None).cast(rows.schema[time].dataType), _NEW: F.lit(True)})
    if log is not None:
        rows = rows.unionByName(log.withColumn(_NEW, F.lit(False)), allowMissingColumns=changed_only)
    log = _close_changed(rows, keys, deletes, version, time, block_size)
    log = log.where(F.col(_CHANGED)).drop(_CHANGED) if changed_only else log.drop(_CHANGED, _NEW)
    return opened_versions(log, deletes, version, time, except_columns), log, issued


def opened_versions(log: DataFrame, deletes: Column, version: str = COMMIT_VERSION, time: str = COMMIT_TIMESTAMP,
                    except_columns: Sequence[str] = FEED_CONTROL_COLUMNS) -> DataFrame:
    """The history that a log of ``scd2_apply_batch`` holds: its changes that opened a version."""
    payload = [c for c in log.columns if c not in {*except_columns, version, time, SK, END_AT, _NEW}]
    return log.where(~F.coalesce(deletes, F.lit(False))).select(
        SK, *payload, F.col(time).alias(START_AT), END_AT, F.col(version).alias(START_VERSION))


def _with_surrogates(changes: DataFrame, history: DataFrame | None, keys: list[str], version: str) -> DataFrame:
    if history is None:
        return changes.withColumn(SK, F.lit(None).cast("bigint"))
    known = history.select(*keys, F.col(START_VERSION).alias(version), SK)
    return changes.join(known, [*keys, version], "left").select(*changes.columns, SK)


def partitions_for(rows: int) -> int:
    """How many partitions keep the sorts of a task in memory, however many rows there are."""
    return max(2, rows // ROWS_PER_TASK + 1)


def _split_hot(rows: DataFrame, keys: list[str], version: str, block_size: int) -> tuple[DataFrame, bool]:
    """Place each key's rows together, those of keys with more than ``block_size`` rows by version block (NULL for others).

    Also tells whether there are such keys; without any there is no block column. They are few: at most one in
    ``block_size`` rows. Rows come out in order of the keys, in as many partitions as ``partitions_for`` gives.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    hot_key = F.when(F.col("__n") > block_size, F.struct(*keys)).alias("key")  # NULL stands for all other keys
    found = counts.groupBy(hot_key).agg(F.sum("__n").alias("n")).collect()
    parts = partitions_for(sum(r["n"] for r in found))
    hot = [(*r["key"], True) for r in found if r["key"] is not None]
    if not hot:
        return rows.repartitionByRange(parts, *keys), False
    schema = rows.select(*keys, F.lit(True).alias("__hot")).schema
    hot = F.broadcast(rows.sparkSession.createDataFrame(hot, schema))
    block = F.when(F.col("__hot"), F.expr(f"`{version}` div {int(block_size)}"))
    return rows.join(hot, keys, "left").withColumn(_BLK, block).drop("__hot").repartitionByRange(parts, *keys, _BLK), True


def _close_changed(rows: DataFrame, keys: list[str], deletes: Column, version: str, time: str, block_size: int) -> DataFrame:
    """Each change once, with the end of those that are new or are followed by a new one (``__changed``) worked out."""
    rows, split = _split_hot(rows, keys, version, block_size)
    rows = rows.withColumns({_TB: F.when(F.coalesce(deletes, F.lit(False)), 0).otherwise(1),
                             "__change": F.struct(F.col(time).alias("at"), F.col(_NEW).alias("new"))})
    first = Window.partitionBy(*keys, *([_BLK] if split else []), version, _TB).orderBy(*_copy_order(rows))
    copies = first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (rows.withColumns({"__copy": F.row_number().over(first), "__sk": F.min(SK).over(copies)})
            .where(F.col("__copy") == 1).withColumn(SK, F.col("__sk")).drop("__copy", "__sk"))
    if split:
        rows = _next_in_blocks(rows, keys, version, _TB, "__change", "__next", few_blocks=True)
    else:
        rows = rows.withColumn("__next", F.lead("__change").over(Window.partitionBy(*keys).orderBy(version, _TB)))
    changed = F.col(_NEW) | F.coalesce(F.col("__next.new"), F.lit(False))
    return rows.withColumns({END_AT: F.when(changed, F.col("__next.at")).otherwise(F.col(END_AT)), _CHANGED: changed}).drop(
        _TB, "__change", "__next")


def _one_per_version(blocked: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    same = Window.partitionBy(*keys, _BLK, version).orderBy(*change_order(blocked, version))
    return blocked.withColumn("__copy", F.row_number().over(same)).where(F.col("__copy") == 1).drop("__copy")


def with_previous(changes: DataFrame, keys: Sequence[str], state: Column, images: bool = False,
                  version: str = COMMIT_VERSION, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Each key's changes, one row per version, with their ``state`` (a struct) and ``previous``, the state of the key's
    change before; NULL for its first one.

    With ``images`` there is also ``before``, the state in the change's own pre-image, NULL without one.
    """
    keys, down = list(keys), "__down"  # the next row in falling order is the previous change
    rows = (changes if images else history_rows(changes)).withColumns({"state": state, down: -F.col(version)})
    rows = _blocked(rows, keys, down, block_size)
    if images:
        image = F.when(F.col(CHANGE_TYPE) == F.lit(PREIMAGE), F.col("state"))
        rows = history_rows(rows.withColumn("before", F.max(image).over(Window.partitionBy(*keys, _BLK, down))))
    return _next_in_blocks(_one_per_version(rows, keys, down), keys, down, down, "state", "previous").drop(down)


def with_validity(changes: DataFrame, keys: Sequence[str], version: str = COMMIT_VERSION, time: str = COMMIT_TIMESTAMP,
                  block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """The changes that were their key's newest at some moment, with ``valid_until``, when they ceased to be (NULL: never).

    At any moment the highest version committed so far counts. Commit times need not rise with versions, so a change
    holds from its commit time to the earliest commit time of any higher version, and never if that came first.
    """
    keys = list(keys)
    rows = _one_per_version(_blocked(history_rows(changes), keys, version, block_size), keys, version)
    higher = Window.partitionBy(*keys, _BLK).orderBy(F.col(version).desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__in_block", F.min(time).over(higher))
    beyond = Window.partitionBy(*keys).orderBy(F.col(_BLK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(*keys, _BLK).agg(F.min(time).alias("__earliest"))
              .withColumn("__beyond", F.min("__earliest").over(beyond)).where("__beyond IS NOT NULL").drop("__earliest"))
    until = F.least("__in_block", "__beyond")
    return (rows.join(blocks, [*keys, _BLK], "left").withColumn("valid_until", until)
            .where(F.col("valid_until").isNull() | (F.col(time) < F.col("valid_until"))).drop(_BLK, "__in_block", "__beyond"))


def number_versions(history: DataFrame, keys: Sequence[str], into: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``into``: 1, 2, ... for the versions of each key in the order in which they were opened."""
    keys = list(keys)
    rows, split = _split_hot(history, keys, START_VERSION, block_size)
    if not split:
        return rows.withColumn(into, F.row_number().over(Window.partitionBy(*keys).orderBy(START_VERSION)))
    blocks = rows.where(F.col(_BLK).isNotNull()).groupBy(*keys, _BLK).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.sum("__n").over(earlier)).where("__before IS NOT NULL").drop("__n")
    place = F.row_number().over(Window.partitionBy(*keys, _BLK).orderBy(START_VERSION))
    return (rows.withColumn("__place", place).join(F.broadcast(blocks), [*keys, _BLK], "left")
            .withColumn(into, (F.col("__place") + F.coalesce("__before", F.lit(0))).cast("int")).drop(_BLK, "__place", "__before"))
