"""Change-feed sources: validation on entry, batch and streaming scans, snapshots presented as feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.flags import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    INSERT,
    NEW_STATE_TYPES,
    PREIMAGE,
)

_CONTROL_TYPES = {
    CHANGE_TYPE: (T.StringType,),
    COMMIT_VERSION: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    COMMIT_TIMESTAMP: (T.TimestampType, T.TimestampNTZType),
}


class FeedSchemaError(ValueError):
    """The input does not look like a change feed with the expected key."""


def validate_feed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail fast, from the schema alone, unless ``df`` carries the change columns and every key column.

    A table without a change feed reads fine but lacks the control columns, so this check is what stops a
    silent wrong answer. Returns ``df`` unchanged.
    """
    if not keys:
        raise FeedSchemaError("a change feed needs at least one key column")
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, allowed in _CONTROL_TYPES.items():
        if name not in fields:
            problems.append(f"missing control column {name}")
        elif not isinstance(fields[name], allowed):
            problems.append(f"control column {name} has type {fields[name].simpleString()}")
    for k in keys:
        if k not in fields:
            problems.append(f"missing key column {k}")
        elif isinstance(fields[k], (T.ArrayType, T.MapType, T.StructType)):
            problems.append(f"key column {k} has nested type {fields[k].simpleString()}")
    if problems:
        raise FeedSchemaError("; ".join(problems))
    return df


def drop_preimages(feed: DataFrame) -> DataFrame:
    """Keep the rows that carry a key's new state: inserts, deletes and post-images (one row per input row)."""
    return feed.where(F.col(CHANGE_TYPE).isin(*NEW_STATE_TYPES))


def only_preimages(feed: DataFrame) -> DataFrame:
    """The pre-images of updates: each key's values before an update."""
    return feed.where(F.col(CHANGE_TYPE) == F.lit(PREIMAGE))


def from_version(feed: DataFrame, start_version: int) -> DataFrame:
    """Skip commits below ``start_version``; every other row passes unchanged (pre-images and repeats too)."""
    return feed.where(F.col(COMMIT_VERSION) >= F.lit(start_version))


def snapshot_as_feed(snapshot: DataFrame, clock: Column | None = None, version: int = 0) -> DataFrame:
    """Present a snapshot as a feed of inserts at one version, so a first load or a replay can reuse the
    replication path. All snapshot columns pass through, soft-deleted rows included."""
    clock = F.current_timestamp() if clock is None else clock
    return snapshot.withColumns({
        CHANGE_TYPE: F.lit(INSERT),
        COMMIT_VERSION: F.lit(version).cast("bigint"),
        COMMIT_TIMESTAMP: clock.cast("timestamp"),
    })


def read_append_only_stream(spark: SparkSession, path: str, schema: T.StructType,
                            clock: Column | None = None, file_pattern: str | None = None) -> DataFrame:
    """Stream a table that only ever grows (rows are never updated in place) as a change feed: every new row
    is an insert, stamped with the micro-batch clock. Tables updated in place need a real change feed."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return snapshot_as_feed(reader.parquet(path), clock)


def stream_path(spark: SparkSession, path: str) -> str:
    """``path``, as a pattern if it is a single file: file streams take a plain path for a folder."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    single = files.exists(location) and files.getFileStatus(location).isFile()
    return f"{path[:-1]}[{path[-1]}]" if single else path


def read_feed_stream(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                     max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Streaming scan of a feed, stored as a folder or one file; new files are picked up in modification order.

    The schema is declared (file streams never infer), and validated like a batch feed. ``file_pattern``
    limits the scan to matching file names, for a feed stored as one file among other tables.
    """
    validate_feed(spark.createDataFrame([], schema), keys)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(stream_path(spark, path))
