"""Table access by name under a folder of Parquet tables (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(root, name))
