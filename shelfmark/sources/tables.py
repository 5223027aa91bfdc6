"""Interface for reading named tables, and a basic implementation over a folder of Parquet files."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from shelfmark import schemas
from shelfmark.schemas import Table


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimiser recognises as empty."""
    null_columns = [
        f"CAST(NULL AS {dtype.simpleString()}) AS {name}"
        for name, dtype in table.columns.items()
    ]
    return spark.range(1).selectExpr(*null_columns).limit(0)


def _make_table_property(table: Table) -> property:
    return property(lambda tables: tables.read(table), doc=f"The {table.name} table.")


class Tables(ABC):
    """Reads tables with their declared schemas, and exposes the common ones as properties."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read ``table`` as a DataFrame."""

    def read_all(self, *tables: Table) -> dict[Table, DataFrame]:
        return {table: self.read(table) for table in tables}

    listing = _make_table_property(schemas.LISTING)
    bodies = _make_table_property(schemas.BODIES)
    sheet = _make_table_property(schemas.SHEET)
    files = _make_table_property(schemas.FILES)
    studies = _make_table_property(schemas.STUDIES)
    versions = _make_table_property(schemas.VERSIONS)
    version_files = _make_table_property(schemas.VERSION_FILES)
    access_log = _make_table_property(schemas.ACCESS_LOG)
    outcomes = _make_table_property(schemas.OUTCOMES)
    users = _make_table_property(schemas.USERS)
    grants = _make_table_property(schemas.GRANTS)
    portal_studies = _make_table_property(schemas.PORTAL_STUDIES)


class TableFolder(Tables):
    """Reads each table from a file or subfolder named ``<name>.parquet``.

    A table's file listing is cached on first read, so later reads see the same files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[Table, DataFrame] = {}

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self.spark.read.schema(table.schema).parquet(
                self.path(table)
            )
        return self._opened[table]
