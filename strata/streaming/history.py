"""A type-2 history that outlives a run, kept by key bucket.

Closed intervals alone cannot place a change that arrives late, so deletes are stored too: one row per change, with the
end of the version that it opened. A batch adds its own changes and the new ends of earlier ones. To place them it moves
only the keys, versions and times stored in the buckets that it touches; other columns are written once and stay where
they are. Readers take each change with its newest end. After many batches a bucket is written anew as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.flags import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, FEED_CONTROL_COLUMNS
from strata.operators.history import END_AT, SK, history_rows, opened_versions, partitions_for, scd2_apply_batch
from strata.streaming.sink import HighWaterMark, TenantVersionedTable

_BUCKET = "__bucket"
_BATCH = "__batch"
_DELETES = "__deletes"
_NEW = "__new"
_REST = "__rest"  # the columns that place no change, as one struct: it takes no room in rows without them
_WHOLE = "__whole"  # its first field, so that it is never empty


class HistoryTable:
    """Versions of each key under ``root``; batches are numbered, and one applied before is skipped.

    ``deletes`` tells which changes close a version without opening one. The number of ``buckets`` is fixed for a
    table's life: choose it so that one bucket's history is a few hundred MB. A bucket is written anew when it holds the
    parts of ``most_parts`` batches.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], deletes: Column,
                 except_columns: Sequence[str] = FEED_CONTROL_COLUMNS, buckets: int = 16, most_parts: int = 16):
        self.keys, self.deletes, self.except_columns, self.most_parts = list(keys), deletes, except_columns, most_parts
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")
        self.history = TenantVersionedTable(spark, f"{root}/history", _BUCKET)
        self.issued = HighWaterMark(spark, f"{root}/issued")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The versions after all batches, or after those numbered below ``before``."""
        found = self._changes(before)
        if found is None:
            return None
        found = found.select("*", f"{_REST}.*").drop(_REST, _WHOLE, _BUCKET)
        return opened_versions(found, F.col(_DELETES), except_columns=[*self.except_columns, _DELETES])

    def _changes(self, before: int | None, buckets: list[str] | None = None) -> DataFrame | None:
        """Every change once, with its newest end."""
        found = self.history.read(before, buckets)
        if found is None:
            return None
        if any(first < last for first, last in self.history.versions_per_tenant(before).values()):
            found = found.repartition(partitions_for(self.issued.read(before)), SK)
            newest = Window.partitionBy(SK).orderBy(F.col(_BATCH).desc())
            found = found.withColumns({END_AT: F.first(END_AT).over(newest), "__place": F.sum(F.col(_NEW).cast("int")).over(newest)})
            found = found.where(F.col(_NEW) & (F.col("__place") == 1)).drop("__place")
        return found.drop(_NEW, _BATCH)

    def apply(self, batch: DataFrame, number: int) -> None:
        """Fold in a batch. The high-water mark is written first, so a crash gives no number twice."""
        if self.history.has(number):
            return
        rows = history_rows(batch).withColumns({_BUCKET: self.bucket, _DELETES: F.coalesce(self.deletes, F.lit(False))})
        touched = sorted(r[0] for r in rows.select(_BUCKET).distinct().collect())
        if not touched:
            return
        # the bucket leads the key, so the rows come out in order of buckets, as they are stored
        keys = [_BUCKET, *self.keys]
        places = [c for c in (*keys, COMMIT_VERSION, COMMIT_TIMESTAMP, CHANGE_TYPE, "_fivetran_synced", _DELETES) if c in rows.columns]
        rest = F.struct(F.lit(True).alias(_WHOLE), *[c for c in rows.columns if c not in places])
        rows = rows.select(*places, rest.alias(_REST))
        spans = self.history.versions_per_tenant(number)
        first = min((spans[b][0] for b in touched if b in spans), default=number)
        add = sum(first <= v < number for v in self.history.versions()) < self.most_parts
        if add:
            known = self.history.read(number, touched)
            known = None if known is None else known.where(_NEW).select(*places, SK)
        else:
            known = self._changes(number, touched)
        _, changes, issued = scd2_apply_batch(None, known, rows, keys, F.col(_DELETES), self.issued.read(number), changed_only=add)
        self.issued.write(issued, number)
        changes = changes.withColumns({_BATCH: F.lit(number).cast("bigint"), _NEW: F.col(_NEW) if add else F.lit(True)})
        # of an earlier change only the number and the new end are stored
        changes = changes.withColumns({c: F.when(F.col(_NEW), F.col(c)) for c in places if c != _BUCKET})
        self.history.write(changes, number, touched, in_order=True, add=add)

    def last_version(self) -> int:
        """The highest commit version applied so far, deletes included; -1 for an empty table."""
        found = self.history.read()
        return -1 if found is None else found.agg(F.max(COMMIT_VERSION)).first()[0]

    def next_number(self) -> int:
        return max(self.history.versions(), default=-1) + 1
