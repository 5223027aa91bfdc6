"""Individual catalogue sync steps and reports on the catalogue's contents."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.distributed.joins import skew_join
from shelfmark.operators import studies, versions
from shelfmark.operators.bodies import body_facts
from shelfmark.operators.content import get_file_sizes
from shelfmark.operators.fingerprints import (
    audit_fingerprints,
    compute_study_fingerprints,
)
from shelfmark.operators.integrity import get_max_ids
from shelfmark.operators.listing import STUDY_KEY, get_listed_studies
from shelfmark.operators.lookups import with_file, with_file_by_hash
from shelfmark.plans.catalog_sync import CatalogTransaction
from shelfmark.queries.content import SIZED_VERSION_FILES_SQL
from shelfmark.queries.context import get_latest_poll, trial_site
from shelfmark.queries.listing import LISTED_FILES_SQL
from shelfmark.schemas import STUDIES
from shelfmark.sources.tables import TableFolder
from shelfmark.workspace import materialize


def new_orgs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new organisations in the latest poll, with their assigned IDs."""
    tables = TableFolder(spark, folder)
    listed_studies = get_listed_studies(get_latest_poll(tables).files)
    max_org_id = get_max_ids({STUDIES: tables.studies})["orgs"]
    return studies.find_new_orgs(listed_studies, tables.studies, max_org_id)


NEW_ORGS_SQL = f"""
SELECT org_name, count(DISTINCT study_name) AS study_count,
       (SELECT coalesce(max(org_id), 0) FROM studies) + row_number() OVER (ORDER BY org_name)
           AS org_id
FROM ({LISTED_FILES_SQL}) ANTI JOIN studies USING (org_name)
GROUP BY org_name
"""


def reconcile_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert studies from the latest poll, updating the availability of existing ones."""
    tables = TableFolder(spark, folder)
    txn = CatalogTransaction(trial_site(tables, STUDIES), get_latest_poll(tables))
    reconciled = txn.merge_studies()
    txn.commit()
    return reconciled.drop("org_id")


RECONCILE_STUDIES_SQL = f"""
WITH listed AS (SELECT DISTINCT org_name, study_name, true AS seen FROM ({LISTED_FILES_SQL})),
compared AS (
    SELECT org_name, study_name, id AS known_id, available AS was_available, seen,
           org_name IN (SELECT org_name FROM listed) AS org_listed
    FROM studies FULL JOIN listed USING (org_name, study_name))
SELECT org_name, study_name, known_id, was_available,
       CASE WHEN org_listed THEN seen IS NOT NULL ELSE was_available END AS available,
       CASE WHEN known_id IS NULL THEN 'insert'
            WHEN available IS NOT DISTINCT FROM was_available THEN 'unchanged'
            WHEN seen THEN 'mark_available' ELSE 'mark_unavailable' END AS action,
       org_listed
FROM compared
"""


def study_aggregate_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each study in the latest poll from its file paths and content hashes."""
    return compute_study_fingerprints(
        get_latest_poll(TableFolder(spark, folder)).files
    ).drop("conflicting")


IS_ACCESS_SQL = "string_split(file_path, '/')[-1] = 'access.txt'"

FINGERPRINT_SQL = f"""
sha256(coalesce(string_agg(file_path || content_hash, '' ORDER BY file_path || content_hash)
                FILTER (NOT {IS_ACCESS_SQL}), ''))
"""

STUDY_AGGREGATE_HASH_SQL = f"""
SELECT org_name, study_name, {FINGERPRINT_SQL} AS aggregate_hash,
       count(*) FILTER (NOT {IS_ACCESS_SQL}) AS versioned_files
FROM ({LISTED_FILES_SQL}) GROUP BY org_name, study_name
"""


def resolve_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each listed study's fingerprint in the catalogue to find which need a new version."""
    tables = TableFolder(spark, folder)
    return _resolve_listed_versions(tables, get_latest_poll(tables).files)


def _resolve_listed_versions(tables: TableFolder, entries: DataFrame) -> DataFrame:
    return versions.resolve_versions(
        compute_study_fingerprints(entries), tables.studies, tables.versions
    )


RESOLVE_VERSIONS_SQL = f"""
WITH listed AS (
    SELECT org_name, study_name, {FINGERPRINT_SQL} AS fingerprint,
           count(*) > count(DISTINCT file_path) AS conflicting
    FROM ({LISTED_FILES_SQL}) GROUP BY org_name, study_name)
SELECT org_name, study_name, fingerprint AS aggregate_hash, s.id AS study_id,
       min(v.id) FILTER (v.aggregate_hash = fingerprint) AS version_id,
       CASE WHEN arg_max(v.aggregate_hash, v.id) = fingerprint THEN 'current'
            WHEN version_id IS NOT NULL THEN 'reverted'
            WHEN conflicting THEN 'conflict' ELSE 'new' END AS status
FROM listed
LEFT JOIN studies s USING (org_name, study_name)
LEFT JOIN study_versions v ON v.study_id = s.id
GROUP BY org_name, study_name, fingerprint, conflicting, s.id
"""


def new_version_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full file list of each new version in the latest poll."""
    tables = TableFolder(spark, folder)
    entries = get_latest_poll(tables).files
    new_versions = (
        _resolve_listed_versions(tables, entries)
        .filter("status = 'new'")
        .select("aggregate_hash", *STUDY_KEY)
    )
    version_files = versions.get_new_version_files(entries, materialize(new_versions))
    return with_file_by_hash(version_files, tables.files).selectExpr(
        *STUDY_KEY,
        "file_path",
        "aggregate_hash",
        "content_hash",
        "file_modified_date",
        "file_id AS known_file_id",
    )


NEW_VERSION_FILES_SQL = f"""
SELECT org_name, study_name, file_path, aggregate_hash, content_hash,
       server_modified AS file_modified_date, f.id AS known_file_id
FROM ({LISTED_FILES_SQL})
JOIN ({RESOLVE_VERSIONS_SQL}) USING (org_name, study_name)
LEFT JOIN catalog_files f USING (content_hash)
WHERE status = 'new'
"""


def org_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Count studies by organisation and availability, including loaded and empty study counts."""
    tables = TableFolder(spark, folder)
    return studies.count_by_org(tables.studies, tables.versions)


ORG_STUDIES_SQL = """
SELECT org_name, available, count(DISTINCT s.id) AS study_count, count(v.id) AS version_count,
       count(DISTINCT s.id) FILTER (currently_loaded) AS loaded_studies,
       count(*) FILTER (v.id IS NULL) AS empty_studies
FROM studies s LEFT JOIN study_versions v ON v.study_id = s.id
GROUP BY org_name, available
"""


def version_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each version: its study, file count, total size and missing file count."""
    tables = TableFolder(spark, folder)
    sizes = get_file_sizes(tables.files, body_facts(tables.bodies))
    return versions.version_contents(
        tables.versions, tables.studies, tables.version_files, sizes
    )


VERSION_CONTENTS_SQL = f"""
SELECT v.id AS study_version_id, org_name, study_name, count(file_id) AS file_count,
       count(file_id) - count(size_bytes) AS missing_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       max(file_modified_date) AS last_modified
FROM study_versions v
JOIN studies s ON s.id = v.study_id
LEFT JOIN ({SIZED_VERSION_FILES_SQL}) vf ON vf.study_version_id = v.id
GROUP BY v.id, org_name, study_name
"""


def version_hash_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each version's fingerprint from its files and compare it with the stored value."""
    tables = TableFolder(spark, folder)
    return audit_fingerprints(tables.versions, tables.version_files, tables.files)


VERSION_HASH_AUDIT_SQL = f"""
SELECT v.id AS study_version_id, count(file_id) AS versioned_files,
       CASE WHEN count(file_id) = count(f.id) THEN {FINGERPRINT_SQL} END AS recomputed_hash,
       CASE WHEN recomputed_hash = aggregate_hash THEN 'ok'
            WHEN recomputed_hash <> aggregate_hash THEN 'mismatch' ELSE 'unverifiable' END AS status
FROM study_versions v
LEFT JOIN (FROM study_version_files WHERE NOT {IS_ACCESS_SQL}) vf ON vf.study_version_id = v.id
LEFT JOIN catalog_files f ON f.id = file_id
GROUP BY v.id, aggregate_hash
"""


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files of each version loaded in the portal, with their content store paths."""
    tables = TableFolder(spark, folder)
    loaded_studies = versions.loaded_studies(tables.studies, tables.versions)
    version_files = skew_join(tables.version_files, loaded_studies, "study_version_id")
    return with_file(version_files, tables.files).select(
        "study_id",
        *STUDY_KEY,
        "study_version_id",
        "file_path",
        "file_id",
        "content_hash",
        "stored_path",
    )


LOADED_STUDIES_SQL = """
SELECT s.id AS study_id, org_name, study_name, available, max(v.id) AS study_version_id
FROM studies s JOIN study_versions v ON v.study_id = s.id
WHERE currently_loaded GROUP BY ALL
"""

LOADED_FILES_SQL = f"""
SELECT study_id, org_name, study_name, study_version_id, file_path, file_id,
       content_hash, stored_path
FROM ({LOADED_STUDIES_SQL})
JOIN study_version_files USING (study_version_id)
LEFT JOIN catalog_files ON id = file_id
"""
