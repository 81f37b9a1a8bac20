"""Point-in-time lookup of type-2 versions: for each probe (a key and a moment), the version of that key
valid at the moment, i.e. with ``__START_AT <= moment < __END_AT`` (open end = unbounded); when several
qualify, the highest start version.

No pairs are formed. Probes and changes of each key are merged into one time-ordered sequence and a running
maximum finds, for each probe, the highest change (in version order) committed at or before the moment. If
that change opens a version, it is the answer: every later change was committed after the moment, so the
version is still open then. If it is a delete, the key has no valid version at the moment unless its commit
times run backwards somewhere; only probes of such keys (rare, found with one pass over the versions) are
resolved by an interval join against that key's versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.flags import COMMIT_TIMESTAMP, COMMIT_VERSION
from strata.operators.history import END_AT, START_AT, START_VERSION, change_sequence
from strata.session import checkpoint_root


def valid_versions(probes: DataFrame, probe_id: Sequence[str], keys: Sequence[str], moment: str,
                   changes: DataFrame, deletes: Column, version: str = COMMIT_VERSION,
                   time: str = COMMIT_TIMESTAMP, time_block_seconds: int = 3600,
                   columns: Sequence[str] = ()) -> DataFrame:
    """Add ``__START_VERSION`` of the version valid at ``moment`` to every probe row (NULL when none), and
    the version's ``columns`` (NULL when none).

    ``probes`` holds ``probe_id`` (unique), the ``keys`` of the history and ``moment``; ``changes`` is the
    feed the history is built from.
    """
    keys, probe_id = list(keys), list(probe_id)
    # The probes and the change sequence are each read by several branches below; a reliable checkpoint of
    # their narrow columns computes each once and cuts the lineage.
    checkpoint_root(changes.sparkSession)
    probes = probes.checkpoint(eager=True)
    sequence = (change_sequence(changes, keys, deletes, version, time)
                .select(*keys, time, version, "__deleting", END_AT, *columns).checkpoint(eager=True))
    rows = sequence.withColumn("__del", F.col("__deleting"))
    rows = rows.select(*keys, F.col(time).alias("__t"),
                       F.struct(F.col(version).alias("v"), F.when(F.col("__del"), 0).otherwise(1).alias("o"))
                       .alias("__ord"), F.lit(0).alias("__kind"), *[F.lit(None).alias(f"__pid_{c}") for c in probe_id])
    rows = rows.withColumn("__pid", F.struct(*[F.col(f"__pid_{c}") for c in probe_id])).drop(
        *[f"__pid_{c}" for c in probe_id])
    # Probes without a moment or with a NULL key have no version; leaving them out also keeps them from
    # gathering in one window partition.
    has_key = F.col(moment).isNotNull()
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    p = probes.where(has_key)
    qs = p.select(*keys, F.col(moment).alias("__t"), F.lit(None).alias("__ord"), F.lit(1).alias("__kind"),
                  F.struct(*[F.col(c).alias(f"__pid_{c}") for c in probe_id]).alias("__pid"))
    events = rows.unionByName(qs.withColumn("__ord", F.col("__ord").cast(rows.schema["__ord"].dataType)))
    # Running maximum in time order, blocked by time bucket so that a key with many probes or changes is
    # spread over one task per bucket: inside a bucket a window carries the maximum, and the maximum of all
    # earlier buckets comes from one small row per (key, bucket).
    events = events.withColumn("__tblk", F.floor(F.unix_micros(F.col("__t").cast("timestamp"))
                                                 / F.lit(int(time_block_seconds) * 1_000_000)))
    events = events.repartition(*keys, "__tblk")
    w = (Window.partitionBy(*keys, "__tblk").orderBy("__t", "__kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = events.withColumn("__in", F.max("__ord").over(w))
    blocks = inner.groupBy(*keys, "__tblk").agg(F.max(F.when(F.col("__kind") == 0, F.col("__ord"))).alias("__bmax"))
    earlier = Window.partitionBy(*keys).orderBy("__tblk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*[F.col(k).alias(f"__b_{k}") for k in keys], F.col("__tblk").alias("__b_tblk"),
                           F.max("__bmax").over(earlier).alias("__carry"))
    probes_only = inner.where(F.col("__kind") == 1)
    cond = [probes_only[k] == blocks[f"__b_{k}"] for k in keys] + [probes_only["__tblk"] == blocks["__b_tblk"]]
    last = probes_only.join(blocks, cond, "left").withColumn("__last", F.greatest("__in", "__carry"))
    last = last.select("__pid", *keys, F.col("__last.v").alias("__v"), F.col("__last.o").alias("__o"))

    backwards = (sequence.where(F.col(END_AT) < F.col(time)).select(*keys).dropDuplicates()
                 .withColumn("__backwards", F.lit(True)))
    last = last.join(backwards, keys, "left")
    certain = last.where((F.col("__o") == 1) | F.col("__v").isNull() | F.col("__backwards").isNull())
    certain = certain.select("__pid", F.when(F.col("__o") == 1, F.col("__v")).alias(START_VERSION))

    residue = last.where((F.col("__o") == 0) & F.col("__backwards")).select("__pid", *keys)
    residue = residue.join(p.select(F.struct(*[F.col(c).alias(f"__pid_{c}") for c in probe_id]).alias("__pid"),
                                    F.col(moment).alias("__m")), "__pid")
    vs = sequence.where(~F.col("__deleting")).select(*keys, F.col(time).alias(START_AT), END_AT,
                                                     F.col(version).alias(START_VERSION), *columns)
    hit = residue.join(vs.select(*keys, START_AT, END_AT, START_VERSION), keys).where((F.col(START_AT) <= F.col("__m"))
                                       & (F.col(END_AT).isNull() | (F.col("__m") < F.col(END_AT))))
    resolved = residue.select("__pid").join(hit.groupBy("__pid").agg(F.max(START_VERSION).alias(START_VERSION)),
                                            "__pid", "left")
    answers = certain.unionByName(resolved)
    out = probes.withColumn("__pid", F.struct(*[F.col(c).alias(f"__pid_{c}") for c in probe_id]))
    out = out.join(answers, "__pid", "left").drop("__pid")
    if columns:
        values = vs.select(*[F.col(k).alias(f"__v_{k}") for k in keys], F.col(START_VERSION).alias("__v_sv"),
                           *columns)
        cond = [out[k] == values[f"__v_{k}"] for k in keys] + [out[START_VERSION] == values["__v_sv"]]
        out = out.join(values, cond, "left").drop(*[f"__v_{k}" for k in keys], "__v_sv")
    return out
