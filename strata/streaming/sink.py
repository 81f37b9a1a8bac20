"""A keyed table kept as one Parquet folder per write, for merge sinks without a table format.

Stock Parquet has no ``MERGE``, and overwriting a folder while reading it fails. So each write of the table
goes to a new folder ``<root>/v=<version>``, named after the micro-batch id (or a run counter), and is marked
complete by Spark's ``_SUCCESS`` file. Readers take the newest complete folder. A retried batch reads the same
previous version and overwrites its own folder, so it writes the same result: retries neither lose nor double
rows. One writer per table root; two streams must never share a root.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_DIR = re.compile(r"^v=(-?\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


BASE_VERSION = -1  # a state loaded before the first micro-batch, which is number 0


class VersionedTable:
    """Newest-complete-version reads and idempotent per-version writes under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        fs, root, jvm = _fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            m = _VERSION_DIR.match(status.getPath().getName())
            if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def latest_version(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def has(self, version: int) -> bool:
        """Whether this version is complete, as after a crash between writing a batch and recording it."""
        return version in self.versions()

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version (below ``before`` when given), or None if there is none."""
        v = self.latest_version(before)
        return None if v is None else self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` (replacing a partial or earlier attempt) and return it read back."""
        df.write.mode("overwrite").parquet(self.path(version))
        return self.spark.read.parquet(self.path(version))

    def next_version(self) -> int:
        v = self.latest_version()
        return 0 if v is None else v + 1


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: cuts lineage and fixes the values between steps."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class HighWaterMark:
    """The highest number issued for a table, stored per version so that a retried batch starts where it did before.

    Write the mark before the version of the table that uses its numbers: a crash in between then wastes no number and
    gives none twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.marks = VersionedTable(spark, root)

    def read(self, before: int | None = None) -> int:
        found = self.marks.read(before)
        return 0 if found is None else found.first()["issued"]

    def write(self, issued: int, version: int) -> None:
        self.marks.write(self.marks.spark.range(1).select(F.lit(issued).cast("bigint").alias("issued")), version)


class TenantVersionedTable:
    """A keyed table whose versions are written per tenant, so a batch rewrites only the tenants it touches.

    Version ``N`` holds the new full state of the tenants batch ``N`` touched, one sub-folder per tenant, and
    an index that tells each tenant's newest version (written last, so an index marks a complete version). A
    tenant whose rows all went away is in the index with no sub-folder. The tenant list is small (one value per
    tenant), which is all that reaches the driver. Any column with few values can stand for the tenant.

    A version may also only add rows to those before it. The index then tells the first version that a reader needs, too.
    """

    def __init__(self, spark: SparkSession, root: str, tenant_column: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tenant_column = tenant_column
        self.index = VersionedTable(spark, f"{self.root}/index")

    def _data(self, version: int) -> str:
        return f"{self.root}/data/v={version:012d}"

    def versions(self) -> list[int]:
        return self.index.versions()

    def has(self, version: int) -> bool:
        return self.index.has(version)

    def latest_per_tenant(self, before: int | None = None) -> dict[str, int]:
        return {t: last for t, (_, last) in self.versions_per_tenant(before).items()}

    def versions_per_tenant(self, before: int | None = None) -> dict[str, tuple[int, int]]:
        """The first and the last of the versions that together hold each tenant's rows."""
        index = self.index.read(before)
        if index is None:
            return {}
        since = "since" if "since" in index.columns else "version"
        return {r["tenant"]: (r[since], r["version"]) for r in index.collect()}

    def read(self, before: int | None = None, tenants: list[str] | None = None) -> DataFrame | None:
        wanted = {t: span for t, span in self.versions_per_tenant(before).items() if tenants is None or t in tenants}
        versions = [v for v in self.versions() if any(first <= v <= last for first, last in wanted.values())]
        fs, _, jvm = _fs(self.spark, self.root)
        folders: dict[int, dict[str, str]] = {}
        for v in versions:
            found = {}
            for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(self._data(v))):
                name = status.getPath().getName()
                if status.isDirectory() and name.startswith("__tenant="):
                    found[unquote(name[len("__tenant="):])] = status.getPath().toString()
            folders[v] = found
        paths = [folders[v][t] for t, (first, last) in sorted(wanted.items()) for v in versions
                 if first <= v <= last and t in folders[v]]
        return self.spark.read.option("mergeSchema", "true").parquet(*paths) if paths else None

    def write(self, df: DataFrame, version: int, tenants: list[str], in_order: bool = False, add: bool = False) -> None:
        """Write the new state of ``tenants`` (all of ``df``'s rows belong to them) as ``version``.

        Rows that come ``in_order`` of tenants are written as they are, without a shuffle. With ``add`` they join those
        that the tenants have already.
        """
        rows = df.withColumn("__tenant", F.col(self.tenant_column))
        rows = rows if in_order else rows.hint("rebalance", "__tenant")
        rows.write.mode("overwrite").partitionBy("__tenant").parquet(self._data(version), compression="zstd")
        known = self.versions_per_tenant(before=version)
        spans = known | {t: (known[t][0] if add and t in known else version, version) for t in tenants}
        rows = [(t, last, first) for t, (first, last) in spans.items()]
        self.index.write(self.spark.createDataFrame(rows, "tenant string, version bigint, since bigint"), version)
