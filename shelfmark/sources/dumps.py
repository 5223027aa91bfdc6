"""Read and write CSV dumps of a database-backed catalogue: eight tables under one folder.

Each table is a ``<name>.csv`` file, or a folder of CSV files, with a header row. Flags are 0 or 1
and timestamps are UTC. An empty field is null, and ``""`` is the empty string. Fields may contain
line breaks, so files are not splittable across tasks: dump a large table as several files.
"""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    when,
)

from shelfmark.functions.labels import IMPORT, VALIDATION, is_success
from shelfmark.schemas import (
    ACCESS_LOG,
    FLAG,
    INT,
    LONG,
    TEXT,
    TIME,
    VERSION_FILES,
    VERSIONS,
    Table,
)
from shelfmark.sources.sheets import CSV_DIALECT
from shelfmark.sources.tables import Tables
from shelfmark.workspace import run_in_parallel

_LOG_COLUMNS = dict(
    id=LONG,
    study_version_id=LONG,
    status_code=INT,
    success=FLAG,
    output=TEXT,
    time_added=LONG,
)

DUMPED_FILES = Table("files", dict(id=LONG, content_hash=TEXT, path=TEXT))
DUMPED_ORGS = Table("orgs", dict(id=LONG, org_name=TEXT))
DUMPED_STUDIES = Table(
    "studies", dict(id=LONG, org_id=LONG, study_name=TEXT, available=FLAG)
)
DUMPED_LOGS = {
    kind: Table(f"study_version_{kind}", _LOG_COLUMNS) for kind in (VALIDATION, IMPORT)
}
# These three tables have the same schema in the dump and in the catalogue.
PASSTHROUGH_TABLES = (VERSIONS, VERSION_FILES, ACCESS_LOG)
DUMPED_TABLES = (
    DUMPED_FILES,
    DUMPED_ORGS,
    DUMPED_STUDIES,
    *PASSTHROUGH_TABLES,
    *DUMPED_LOGS.values(),
)

_DIALECT = CSV_DIALECT | {"lineSep": "\n"}


class DumpReader(Tables):
    """Reads the ``DUMPED_TABLES``, failing on a header mismatch, short row or invalid value."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.csv"

    def read(self, table: Table) -> DataFrame:
        *leading_cols, last_col = table.columns
        # Handle CRLF manually: with auto-detection, the parser also converts it to LF in fields.
        header = self.spark.read.text(self.path(table), lineSep="\n").first()
        cr_suffix = "\r" if header and header.value.endswith("\r") else ""
        raw_table = Table(
            table.name, dict.fromkeys([*leading_cols, last_col + cr_suffix], TEXT)
        )
        reader = self.spark.read.schema(raw_table.schema).options(
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            nullValue=uuid.uuid4().hex,  # By default, empty strings would also be read as null.
            **_DIALECT,
        )
        df = reader.csv(self.path(table)).toDF(*table.columns)
        if cr_suffix:
            last_value = nullif(col(last_col), lit(cr_suffix))
            df = df.withColumn(last_col, regexp_replace(last_value, r"\r\z", ""))
        return df.select(*(_strict_cast(table, name) for name in table.columns))

    def write(self, state: Tables) -> None:
        """Export a catalogue to a new folder so that it can be loaded back into a database."""
        outcomes = state.outcomes.withColumn("success", is_success(col("status_code")))
        logs = outcomes.withColumnRenamed("tool_output", "output")
        orgs = state.studies.groupBy(col("org_id").alias("id"))
        tables = {
            DUMPED_FILES: state.files.withColumnRenamed("stored_path", "path"),
            DUMPED_ORGS: orgs.agg(F.min("org_name").alias("org_name")),
            DUMPED_STUDIES: state.studies,
            **state.read_all(*PASSTHROUGH_TABLES),
            **{
                table: logs.filter(col("kind") == kind)
                for kind, table in DUMPED_LOGS.items()
            },
        }
        run_in_parallel(
            self.spark, *(partial(self._write, *item) for item in tables.items())
        )

    def _write(self, table: Table, df: DataFrame) -> None:
        dtypes = {
            name: INT if dtype == FLAG else dtype
            for name, dtype in table.columns.items()
        }
        output_df = df.select(
            *(col(name).cast(dtype) for name, dtype in dtypes.items())
        )
        writer = output_df.write.options(
            timeZone="UTC", timestampFormat="yyyy-MM-dd HH:mm:ss"
        )
        writer.options(**_DIALECT).csv(self.path(table))


def _strict_cast(table: Table, name: str) -> Column:
    """Cast a string column to its declared type, raising where a cast would silently give null."""
    raw, dtype = col(name), table.columns[name]
    if dtype == TEXT:
        return raw
    parsed = (concat(raw, lit("Z")) if dtype == TIME else raw).try_cast(dtype)
    error_message = concat(lit(f"Unreadable value in {table.name}.{name}: "), raw)
    return when(raw.isNotNull(), coalesce(parsed, raise_error(error_message))).alias(
        name
    )
