"""Migrate the catalogue of a database-backed installation from its dump.

Ids are preserved, so the portal, version folders and report links stay valid, and the next sync
continues the id sequences. Rows with existing violations are migrated and reported, not dropped.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from shelfmark.distributed.joins import skew_join
from shelfmark.errors import IntegrityError, RunAbortedError
from shelfmark.filesystem import qualify_path
from shelfmark.functions.labels import IMPORT, VALIDATION
from shelfmark.operators.integrity import find_new_row_violations
from shelfmark.plans.site import Site
from shelfmark.schemas import (
    CATALOG_TABLES,
    FILES,
    MIGRATED_ORGS,
    OUTCOMES,
    STUDIES,
    VERSION_FLAGS,
    VIOLATIONS,
    Table,
)
from shelfmark.sources import dumps
from shelfmark.sources.dumps import DUMPED_LOGS, DUMPED_TABLES, DumpReader
from shelfmark.sources.tables import Tables
from shelfmark.workspace import count_parquet_rows, run_in_parallel, materialize

# Key in ``marks`` for the dump folder that the site was migrated from.
MIGRATED_FROM = "migrated_from"

# Maps each state table to its source tables in the dump.
SOURCE_TABLES = {
    FILES: [dumps.DUMPED_FILES],
    MIGRATED_ORGS: [dumps.DUMPED_ORGS],
    STUDIES: [dumps.DUMPED_STUDIES],
    OUTCOMES: list(DUMPED_LOGS.values()),
    **{table: [table] for table in dumps.PASSTHROUGH_TABLES},
}


def migrate(site: Site, dump: DumpReader) -> DataFrame:
    """Atomically commit the dump as the site's catalogue and return its violations.

    The returned violations are non-fatal, such as dangling foreign keys. Rerunning with the same
    dump is a no-op, even if the site has changed since.

    Raises:
        RunAbortedError: The site already has a different catalogue.
        IntegrityError: An id is duplicated, or a table's row count differs from its dump. Only
            the ``violations`` table is written.
    """
    txn = site.state.begin()
    dump_path = qualify_path(site.spark, dump.folder)
    if txn.marks.get(MIGRATED_FROM) == dump_path:
        return txn.read(VIOLATIONS)
    if not all(txn.read(table).isEmpty() for table in CATALOG_TABLES):
        raise RunAbortedError("The site has a catalogue already; migrate to a new one.")

    reads = (
        lambda table=table: materialize(dump.read(table)) for table in DUMPED_TABLES
    )
    parsed = dict(zip(DUMPED_TABLES, run_in_parallel(site.spark, *reads)))
    writes = (
        partial(txn.replace, *item) for item in _convert_dumped_tables(parsed).items()
    )
    run_in_parallel(site.spark, *writes)
    violations = txn.replace(
        VIOLATIONS, find_new_row_violations(txn.read_all(*SOURCE_TABLES), {})
    )

    duplicate_ids = violations.filter(
        "rule = 'unique' AND key_columns IN ('id', 'kind,id')"
    )
    tables_with_duplicates = duplicate_ids.select("table_name").distinct().collect()
    errors = [f"{name} repeats ids" for (name,) in tables_with_duplicates]
    for table, sources in SOURCE_TABLES.items():
        source_count = sum(count_parquet_rows(parsed[source]) for source in sources)
        if (target_count := count_parquet_rows(txn.read(table))) != source_count:
            errors.append(
                f"{table.name} has {target_count} rows instead of {source_count}"
            )
    if errors:
        with site.state.begin() as report_txn:
            report_txn.replace(VIOLATIONS, violations)
        raise IntegrityError(f"Migration abandoned: {'; '.join(sorted(errors))}.")
    txn.marks[MIGRATED_FROM] = dump_path
    txn.commit()
    return violations


def build_version_inventory(state: Tables) -> DataFrame:
    """Summarise each version and its related rows, to reconcile with the source installation."""
    catalogued = state.files.selectExpr("id AS file_id", "true AS is_catalogued")
    version_files = skew_join(
        state.version_files.drop("file_path"), catalogued, "file_id", "left"
    )
    file_stats = version_files.groupBy("study_version_id").agg(
        expr("count(*) AS file_count"),
        expr("count(is_catalogued) AS catalogued_files"),
        expr("max(file_modified_date) AS last_modified"),
    )
    run_stats = state.outcomes.groupBy("study_version_id").agg(
        count_if(col("kind") == VALIDATION).alias("validations"),
        count_if(col("kind") == IMPORT).alias("imports"),
        expr("sum(octet_length(tool_output)) AS output_bytes"),
    )
    access_counts = state.access_log.groupBy("study_id").agg(
        expr("count(*) AS access_count")
    )
    studies = state.studies.withColumnRenamed("id", "study_id").join(
        access_counts, "study_id", "full"
    )
    versions = state.versions.withColumnRenamed("id", "study_version_id")
    return (
        skew_join(versions, studies, "study_id", "left")
        .join(file_stats, "study_version_id", "left")
        .join(run_stats, "study_version_id", "left")
        .fillna(
            0,
            [
                "file_count",
                "catalogued_files",
                "access_count",
                "validations",
                "imports",
            ],
        )
        .select(
            "study_version_id",
            *VERSION_FLAGS,
            "org_name",
            "study_name",
            "file_count",
            "catalogued_files",
            "last_modified",
            "access_count",
            "validations",
            "imports",
            "output_bytes",
        )
    )


def _convert_dumped_tables(parsed: dict[Table, DataFrame]) -> dict[Table, DataFrame]:
    """Convert the dumped tables to the schemas of the state tables."""
    orgs = parsed[dumps.DUMPED_ORGS]
    org_names = orgs.withColumnRenamed("id", "org_id")
    logs = (
        parsed[table].withColumn("kind", lit(kind))
        for kind, table in DUMPED_LOGS.items()
    )
    return {
        FILES: parsed[dumps.DUMPED_FILES].withColumnRenamed("path", "stored_path"),
        MIGRATED_ORGS: orgs,
        STUDIES: skew_join(parsed[dumps.DUMPED_STUDIES], org_names, "org_id", "left"),
        OUTCOMES: reduce(DataFrame.union, logs).withColumnRenamed(
            "output", "tool_output"
        ),
        **{table: parsed[table] for table in dumps.PASSTHROUGH_TABLES},
    }
