"""End-to-end catalogue sync queries: incremental, bootstrap, strict mode and crash recovery."""

from collections.abc import Mapping
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from shelfmark.errors import IntegrityError
from shelfmark.functions.text import string_array_literal
from shelfmark.operators.listing import STUDY_KEY
from shelfmark.operators.studies import orgs
from shelfmark.operators.versions import summarise_studies
from shelfmark.plans.catalog_sync import CatalogTransaction, sync_catalog
from shelfmark.plans.site import Site
from shelfmark.queries.access import REGISTER_ACCESS_SQL
from shelfmark.queries.catalog import (
    NEW_VERSION_FILES_SQL,
    RECONCILE_STUDIES_SQL,
    RESOLVE_VERSIONS_SQL,
)
from shelfmark.queries.content import UPSERT_FILES_SQL
from shelfmark.queries.context import SETTINGS, get_latest_poll, trial_site
from shelfmark.queries.listing import LISTED_FILES_SQL
from shelfmark.schemas import (
    ACCESS_LOG,
    CATALOG_TABLES,
    FILES,
    STUDIES,
    VERSION_FILES,
    VERSIONS,
    VIOLATIONS,
)
from shelfmark.sources.content import TableContent
from shelfmark.sources.tables import TableFolder, Tables

SYNCED_TABLES = (FILES, STUDIES, ACCESS_LOG, VERSIONS, VERSION_FILES)


def catalog_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest poll to the catalogue, publish the dashboards, and summarise each study."""
    tables = TableFolder(spark, folder)
    return _sync_and_summarise(trial_site(tables, *CATALOG_TABLES), tables)


def _sync_and_summarise(site: Site, tables: TableFolder) -> DataFrame:
    sync_catalog(site, get_latest_poll(tables), TableContent(tables.bodies))
    state = site.state.snapshot()
    return summarise_studies(
        state.studies, state.versions, state.version_files, state.access_log
    )


SYNCED_STUDIES_SQL = f"""
WITH used_ids AS (
    SELECT id FROM studies
    UNION SELECT study_id FROM study_versions UNION SELECT study_id FROM study_access)
SELECT coalesce(known_id, (SELECT coalesce(max(id), 0) FROM used_ids) + row_number() OVER (
           PARTITION BY known_id ORDER BY org_name, study_name)) AS id,
       org_name, study_name, available
FROM ({RECONCILE_STUDIES_SQL})
"""

CATALOG_SYNC_SQL = f"""
WITH old_versions AS (
    SELECT study_id AS id, count(*) AS versions, max(v.id) AS newest,
           arg_max(aggregate_hash, v.id) AS old_hash
    FROM study_versions v GROUP BY study_id),
new_versions AS (
    SELECT org_name, study_name, aggregate_hash AS new_hash, count(*) AS new_files
    FROM ({NEW_VERSION_FILES_SQL}) GROUP BY ALL),
new_access AS (
    SELECT org_name, study_name, count(append_no) AS added
    FROM ({REGISTER_ACCESS_SQL}) GROUP BY ALL)
SELECT org_name, study_name, s.id AS study_id, available,
       coalesce(versions, 0) + (new_hash IS NOT NULL)::INT AS version_count,
       coalesce(new_hash, old_hash) AS newest_hash,
       coalesce(new_files, (SELECT count(*) FROM study_version_files
                            WHERE study_version_id = newest)) AS newest_files,
       coalesce(added, 0) + (SELECT count(*) FROM study_access a WHERE a.study_id = s.id)
           AS access_count
FROM ({SYNCED_STUDIES_SQL}) s
LEFT JOIN old_versions USING (id)
LEFT JOIN new_versions USING (org_name, study_name)
LEFT JOIN new_access USING (org_name, study_name)
"""


def catalog_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load on an empty site: create the tables and catalogue the whole share."""
    tables = TableFolder(spark, folder)
    site = trial_site(tables)
    site.create_missing_tables()
    return _sync_and_summarise(site, tables).selectExpr(
        *STUDY_KEY,
        "study_id",
        "newest_hash AS aggregate_hash",
        "newest_files AS file_count",
        "access_count",
    )


CATALOG_BOOTSTRAP_SQL = f"""
WITH {", ".join(f"{table.name} AS (FROM {table.name} WHERE false)" for table in SYNCED_TABLES)}
SELECT org_name, study_name, study_id, newest_hash AS aggregate_hash, newest_files AS file_count,
       access_count
FROM ({CATALOG_SYNC_SQL})
"""


def catalog_sync_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Sync in strict mode, leaving the catalogue unchanged if a path is listed with two hashes."""
    tables = TableFolder(spark, folder)
    site = trial_site(tables, *CATALOG_TABLES, strict=True)
    txn = CatalogTransaction(site, get_latest_poll(tables))
    txn.merge_all(TableContent(tables.bodies))
    committed = False
    with suppress(IntegrityError):
        txn.commit()
        committed = True

    after = site.state.snapshot()
    row_counts = _count_table_rows(
        {
            "rows_before": txn.before,
            "rows_candidate": txn.candidate,
            "rows_after": after,
        }
    )
    violations = after.read(VIOLATIONS).groupBy("table_name").count()
    return (
        row_counts.join(violations, "table_name", "left")
        .selectExpr(*row_counts.columns, "coalesce(count, 0) AS violations")
        .withColumn("committed", lit(committed))
    )


SYNC_SIZES_SQL = f"""
WITH resolved AS ({RESOLVE_VERSIONS_SQL}),
paths AS (FROM ({LISTED_FILES_SQL}) JOIN resolved USING (org_name, study_name)),
reconciled AS ({RECONCILE_STUDIES_SQL})
SELECT 'catalog_files' AS table_name, (SELECT count(*) FROM catalog_files) AS rows_before,
       count(*) AS added, 0 AS held_back, 0::BIGINT AS violations
FROM ({UPSERT_FILES_SQL}) WHERE action = 'inserted'
UNION ALL
SELECT 'orgs', (SELECT count(DISTINCT org_name) FROM studies), count(DISTINCT org_name), 0, 0
FROM reconciled ANTI JOIN studies USING (org_name)
UNION ALL
SELECT 'studies', count(known_id), count(*) - count(known_id), 0, 0 FROM reconciled
UNION ALL
SELECT 'study_access', (SELECT count(*) FROM study_access), count(append_no), 0, 0
FROM ({REGISTER_ACCESS_SQL})
UNION ALL
SELECT 'study_versions', (SELECT count(*) FROM study_versions),
       count(*) FILTER (status = 'new'), count(*) FILTER (status = 'conflict'), 0
FROM resolved
UNION ALL
SELECT 'study_version_files', (SELECT count(*) FROM study_version_files),
       count(*) FILTER (status = 'new'), count(*) FILTER (status = 'conflict'),
       (SELECT count(*) FROM (SELECT 1 FROM paths WHERE status = 'conflict'
                              GROUP BY org_name, study_name, file_path HAVING count(*) > 1))
FROM paths
"""

CATALOG_SYNC_STRICT_SQL = f"""
SELECT table_name, rows_before, rows_before + added + held_back AS rows_candidate,
       CASE WHEN clean THEN rows_candidate ELSE rows_before END AS rows_after,
       violations, clean AS committed
FROM (SELECT *, sum(violations) OVER () = 0 AS clean FROM ({SYNC_SIZES_SQL}))
"""


def catalog_sync_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash mid-sync, rerun the sync twice, and count committed rows at each stage."""
    tables = TableFolder(spark, folder)
    root = trial_site(tables, *CATALOG_TABLES).root
    poll = get_latest_poll(tables)
    content = TableContent(tables.bodies).indexed()

    def reopen_site() -> Site:
        return Site(spark, root, SETTINGS)

    snapshots = {"rows_before": reopen_site().state.snapshot()}
    interrupted_txn = CatalogTransaction(reopen_site(), poll)
    interrupted_txn.merge_files(interrupted_txn.plan_downloads(content))
    snapshots["rows_after_stop"] = reopen_site().state.snapshot()
    for label in ("rows_after_restart", "rows_after_rerun"):
        sync_catalog(reopen_site(), poll, content, publish=False)
        snapshots[label] = reopen_site().state.snapshot()
    return _count_table_rows(snapshots)


CATALOG_SYNC_RESTART_SQL = f"""
SELECT table_name, rows_before, rows_before AS rows_after_stop,
       rows_before + added AS rows_after_restart, rows_before + added AS rows_after_rerun
FROM ({SYNC_SIZES_SQL})
"""


def _count_table_rows(snapshots: Mapping[str, Tables]) -> DataFrame:
    """Return row counts for each synced table and ``orgs``, with one column per snapshot."""
    labelled_dfs = []
    for label, snapshot in snapshots.items():
        table_dfs = {table.name: snapshot.read(table) for table in SYNCED_TABLES}
        table_dfs["orgs"] = orgs(snapshot.studies)
        labelled_dfs += [
            df.select(lit(name), lit(label)) for name, df in table_dfs.items()
        ]
    # Add an unlabelled placeholder row per table so that empty tables appear in the result.
    names = snapshot.spark.range(1).select(
        explode(string_array_literal(table_dfs)), lit("")
    )
    counts = [count_if(col("moment") == label).alias(label) for label in snapshots]
    combined = reduce(DataFrame.union, labelled_dfs, names.toDF("table_name", "moment"))
    return combined.groupBy("table_name").agg(*counts)
