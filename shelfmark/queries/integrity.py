"""Integrity reports over the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import integrity
from shelfmark.schemas import CATALOG_TABLES, GRANTS
from shelfmark.sources.tables import TableFolder


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate values in declared or assumed unique keys."""
    return integrity.unique_violations(
        TableFolder(spark, folder).read_all(*CATALOG_TABLES, GRANTS)
    )


UNIQUE_VIOLATIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{key.table.name}' AS table_name, '{key.key_columns}' AS key_columns,
           {key.columns[0]}::VARCHAR AS value_1,
           {key.columns[1] if key.columns[1:] else "''"}::VARCHAR AS value_2, count(*) AS row_count
    FROM {key.table.name} GROUP BY {key.key_columns} HAVING count(*) > 1
    """ for key in integrity.REPORTED_KEYS)


def fk_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values that reference a missing study, version or file."""
    return integrity.fk_violations(TableFolder(spark, folder).read_all(*CATALOG_TABLES))


FK_VIOLATIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{child.name}' AS child_table, '{column}' AS child_column,
           {column} AS missing_id, count(*) AS row_count
    FROM {child.name} WHERE {column} NOT IN (SELECT id FROM {parent.name}) GROUP BY {column}
    """ for child, (column,), parent in integrity.FOREIGN_KEYS)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls and distinct values per catalogue column, and flag nulls in required columns."""
    return integrity.column_profile(
        TableFolder(spark, folder).read_all(*CATALOG_TABLES)
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           {column in table.required} AS required, required AND null_count > 0 AS violated
    FROM {table.name}
    """ for table in CATALOG_TABLES for column in table.columns)
