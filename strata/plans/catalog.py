"""Metadata jobs: keys from the data dictionary, tables per schema, tenant discovery and a dictionary
defect report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import catalog as cat
from strata.sources.tables import read_table


def table_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary key columns and types of every described table, in one pass over the dictionary."""
    return cat.primary_keys(read_table(spark, root, "data_dictionary"))


TABLE_PRIMARY_KEYS_SQL = """
SELECT database_name, schema_name, table_name,
       list(lower(column_name) ORDER BY lower(column_name), lower(column_type)) AS pk_columns,
       list(lower(column_type) ORDER BY lower(column_name), lower(column_type)) AS pk_types
FROM (SELECT DISTINCT * FROM data_dictionary WHERE is_pk = 'PK')
GROUP BY ALL
"""


def table_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Foreign key columns of every described table, in one pass over the dictionary."""
    return cat.foreign_keys(read_table(spark, root, "data_dictionary"))


TABLE_FOREIGN_KEYS_SQL = """
SELECT database_name, schema_name, table_name, list(DISTINCT lower(column_name) ORDER BY lower(column_name)) AS fk_columns
FROM data_dictionary
WHERE fk_ref IS NOT NULL AND trim(fk_ref) <> '' AND (is_pk IS NULL OR is_pk = '0')
GROUP BY ALL
"""


def schema_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables of every schema in processing order, without the connector's log tables."""
    return cat.schema_tables(read_table(spark, root, "table_inventory"))


SCHEMA_TABLES_SQL = """
SELECT table_schema, table_name,
       CAST(row_number() OVER (PARTITION BY table_schema ORDER BY table_name COLLATE "binary") AS INTEGER) AS position
FROM table_inventory WHERE table_name NOT IN ('connector_audit', 'connector_log')
"""


def tenant_discovery(spark: SparkSession, root: str, table_name: str = "invoice",
                     product: str = "billing") -> DataFrame:
    """Tenant schemas holding the table and tagged with the product, in processing order."""
    return cat.tenants_of(read_table(spark, root, "table_inventory"), read_table(spark, root, "schema_tags"),
                          table_name, product)


TENANT_DISCOVERY_SQL = """
SELECT table_schema, CAST(row_number() OVER (ORDER BY table_schema) AS INTEGER) AS position
FROM (SELECT DISTINCT table_schema FROM table_inventory WHERE table_name = 'invoice')
WHERE table_schema IN (SELECT schema_name FROM schema_tags WHERE tag_name = 'product' AND tag_value = 'billing')
"""


def dictionary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary defects per table that break key resolution: no key, odd key markers, column names not in
    lower case, repeated rows."""
    d = read_table(spark, root, "data_dictionary")
    distinct = d.dropDuplicates()
    per_table = distinct.groupBy(*cat.TABLE_ID).agg(
        F.max(F.coalesce(F.col("is_pk") == F.lit("PK"), F.lit(False))).alias("has_pk"),
        F.count_if(F.col("is_pk").isNotNull() & ~F.col("is_pk").isin("PK", "0")).cast("bigint").alias("odd_markers"),
        F.count_distinct(F.when(F.col("column_name") != F.lower("column_name"), F.col("column_name")))
        .cast("bigint").alias("mixed_case_columns"),
        F.count(F.lit(1)).alias("__distinct"))
    totals = d.groupBy(*cat.TABLE_ID).agg(F.count(F.lit(1)).alias("__total"))
    return per_table.join(totals, list(cat.TABLE_ID)).select(
        *cat.TABLE_ID, "has_pk", "odd_markers", "mixed_case_columns",
        (F.col("__total") - F.col("__distinct")).cast("bigint").alias("repeated_rows"))


DICTIONARY_KEY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM data_dictionary),
t AS (SELECT database_name, schema_name, table_name, count(*) AS total FROM data_dictionary GROUP BY ALL)
SELECT d.database_name, d.schema_name, d.table_name,
       bool_or(coalesce(is_pk = 'PK', false)) AS has_pk,
       CAST(count(*) FILTER (WHERE is_pk IS NOT NULL AND is_pk NOT IN ('PK', '0')) AS BIGINT) AS odd_markers,
       CAST(count(DISTINCT column_name) FILTER (WHERE column_name <> lower(column_name)) AS BIGINT) AS mixed_case_columns,
       CAST(any_value(t.total) - count(*) AS BIGINT) AS repeated_rows
FROM d JOIN t USING (database_name, schema_name, table_name)
GROUP BY d.database_name, d.schema_name, d.table_name
"""
