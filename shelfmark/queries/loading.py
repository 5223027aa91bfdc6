"""Work queues and jobs for validating and importing versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shelfmark.distributed.joins import skew_join
from shelfmark.operators import loading
from shelfmark.operators.versions import get_active_versions, get_latest_versions
from shelfmark.plans import importing
from shelfmark.plans.maintenance import unload_superseded_versions
from shelfmark.plans.site import Site
from shelfmark.plans.validation import validate_versions
from shelfmark.queries.context import SETTINGS, trial_site
from shelfmark.queries.metadata import VERSION_META_FILE_SQL
from shelfmark.schemas import (
    FILES,
    MANIFEST,
    OUTCOMES,
    REMOVALS,
    STUDIES,
    VERSION_FILES,
    VERSIONS,
)
from shelfmark.sources.content import TableContent
from shelfmark.sources.tables import TableFolder
from shelfmark.workspace import materialize

LATEST_RESULTS_SQL = """
SELECT *, coalesce(status_code IN (0, 3), false) AS success FROM version_outcomes
QUALIFY id = max(id) OVER (PARTITION BY kind, study_version_id)
"""

IMPORT_CANDIDATES_SQL = """
SELECT * RENAME (id AS study_version_id),
       row_number() OVER (PARTITION BY study_id ORDER BY id DESC) AS place
FROM study_versions
WHERE coalesce(loads_successfully, true)
  AND study_id IN (SELECT id FROM studies WHERE available)
  AND id IN (SELECT o.study_version_id FROM version_outcomes o WHERE kind = 'validation')
"""


def versions_needing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation queue, flagging versions superseded by a newer one."""
    tables = TableFolder(spark, folder)
    queue = loading.get_pending_validations(tables.versions, tables.studies)
    latest = get_latest_versions(tables.versions).withColumnRenamed(
        "study_version_id", "newest_id"
    )
    return skew_join(queue, latest, "study_id").selectExpr(
        "study_version_id",
        "study_id",
        "aggregate_hash",
        "org_name",
        "study_name",
        "study_version_id < newest_id AS superseded",
    )


VERSIONS_NEEDING_VALIDATION_SQL = """
SELECT v.id AS study_version_id, study_id, aggregate_hash, org_name, study_name,
       EXISTS (FROM study_versions later WHERE later.study_id = v.study_id AND later.id > v.id)
           AS superseded
FROM study_versions v JOIN studies s ON s.id = v.study_id
WHERE passes_validation IS NULL
"""


def active_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return each study's active portal version and the number of versions flagged as loaded."""
    extra_columns = "aggregate_hash", "passes_validation", "loads_successfully"
    active = get_active_versions(TableFolder(spark, folder).versions, *extra_columns)
    return active.withColumnRenamed("version_count", "loaded_versions")


ACTIVE_VERSION_SQL = """
SELECT study_id, id AS study_version_id, aggregate_hash, passes_validation, loads_successfully,
       count(*) OVER (PARTITION BY study_id) AS loaded_versions
FROM study_versions WHERE currently_loaded
QUALIFY id = max(id) OVER (PARTITION BY study_id)
"""


def repair_loaded_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Clear the loaded flag on all but each study's latest loaded version, and return the flags."""
    site = trial_site(TableFolder(spark, folder), VERSIONS)
    changed = unload_superseded_versions(site).selectExpr("id", "true AS changed")
    return (
        site.state.read(VERSIONS)
        .join(changed, "id", "left")
        .fillna({"changed": False})
        .selectExpr("id AS study_version_id", "study_id", "currently_loaded", "changed")
    )


REPAIR_LOADED_FLAGS_SQL = f"""
WITH repaired AS (
    SELECT id, study_id, currently_loaded AS was_loaded,
           CASE WHEN loaded_versions > 1 THEN id = study_version_id ELSE was_loaded END AS loaded
    FROM study_versions LEFT JOIN ({ACTIVE_VERSION_SQL}) USING (study_id))
SELECT id AS study_version_id, study_id, loaded AS currently_loaded,
       loaded IS DISTINCT FROM was_loaded AS changed
FROM repaired
"""


def versions_needing_import(spark: SparkSession, folder: str) -> DataFrame:
    """Return the import queue: each available study's latest eligible version, if not loaded."""
    return loading.get_pending_imports(
        importing.candidates(TableFolder(spark, folder), SETTINGS)
    )


VERSIONS_NEEDING_IMPORT_SQL = f"""
SELECT study_id, study_version_id, aggregate_hash,
       passes_validation, loads_successfully, currently_loaded
FROM ({IMPORT_CANDIDATES_SQL}) WHERE place = 1 AND NOT coalesce(currently_loaded, false)
"""


def import_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a nightly run's import attempts, falling back to older versions until one loads."""
    return _get_import_attempts(TableFolder(spark, folder)).select(
        "study_id", "attempt_no", "study_version_id", "status_code", "success"
    )


def _get_import_attempts(tables: TableFolder) -> DataFrame:
    return loading.import_ladder(
        importing.candidates(tables, SETTINGS), tables.outcomes
    )


IMPORT_LADDER_SQL = f"""
WITH RECURSIVE rungs AS (
    SELECT study_id, place, study_version_id, currently_loaded, status_code,
           coalesce(success, false) AS loads
    FROM ({IMPORT_CANDIDATES_SQL})
    LEFT JOIN (FROM ({LATEST_RESULTS_SQL}) WHERE kind = 'import') USING (study_version_id)),
tried AS (
    FROM rungs WHERE place = 1 AND NOT coalesce(currently_loaded, false)
    UNION ALL
    SELECT rungs.* FROM tried JOIN rungs
        ON rungs.study_id = tried.study_id AND rungs.place = tried.place + 1
    WHERE NOT tried.loads)
SELECT study_id, place::INT AS attempt_no, study_version_id, status_code, loads AS success
FROM tried
"""


def import_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Write the list of partially loaded studies to remove from the portal after failed imports."""
    tables = TableFolder(spark, folder)
    failed_attempts = materialize(_get_import_attempts(tables).filter("NOT success"))
    meta_files = importing.meta_files_of(
        failed_attempts, tables, TableContent(tables.bodies)
    )
    removals = loading.removals(failed_attempts, meta_files, SETTINGS.link_dir)
    with trial_site(tables).state.begin() as txn:
        return txn.replace(REMOVALS, removals.withColumn("run_no", lit(1))).drop(
            "run_no"
        )


IMPORT_REMOVALS_SQL = f"""
SELECT study_version_id, study_id, attempt_no,
       '/study_link_dir/' || study_version_id || '/' || file_path AS meta_path, identifier
FROM ({IMPORT_LADDER_SQL}) JOIN ({VERSION_META_FILE_SQL}) USING (study_version_id)
WHERE NOT success
"""


def staging_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the links used to stage each pending version's folder from the content store."""
    tables = TableFolder(spark, folder)
    links = loading.staging_manifest(
        tables.version_files,
        tables.files,
        SETTINGS.link_dir,
        for_validation=loading.get_pending_validations(tables.versions, tables.studies),
        for_import=loading.get_pending_imports(importing.candidates(tables, SETTINGS)),
    )
    with trial_site(tables).state.begin() as txn:
        return txn.upsert(MANIFEST, links)


STAGING_MANIFEST_SQL = f"""
SELECT study_version_id, file_path,
       '/study_link_dir/' || study_version_id || '/' || file_path AS link_path, stored_path,
       v.study_id IS NOT NULL AS for_validation, i.study_id IS NOT NULL AS for_import
FROM study_version_files
LEFT JOIN ({VERSIONS_NEEDING_VALIDATION_SQL}) v USING (study_version_id)
LEFT JOIN ({VERSIONS_NEEDING_IMPORT_SQL}) i USING (study_version_id)
LEFT JOIN catalog_files ON id = file_id
WHERE for_validation OR for_import
"""


def study_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Stage unvalidated versions, log the validator's results, and set ``passes_validation``."""
    site = trial_site(
        TableFolder(spark, folder), FILES, STUDIES, VERSIONS, VERSION_FILES, OUTCOMES
    )
    run = validate_versions(site)
    actions = run.due.selectExpr(
        "study_version_id",
        "if(success IS NULL, 'waiting', if(success, 'passed', 'failed')) AS action",
        "status_code",
    )
    staged_counts = run.manifest.groupBy("study_version_id").agg(
        expr("count(stored_path) AS staged_files")
    )
    return (
        site.state.read(VERSIONS)
        .selectExpr("id AS study_version_id", "passes_validation")
        .join(actions, "study_version_id", "left")
        .join(staged_counts, "study_version_id", "left")
        .fillna({"action": "skipped", "staged_files": 0})
    )


STUDY_VALIDATION_SQL = f"""
WITH due AS (
    SELECT study_version_id, success, status_code,
           (SELECT count(*) FROM study_version_files vf JOIN catalog_files f ON f.id = file_id
            WHERE vf.study_version_id = q.study_version_id) AS staged_files
    FROM ({VERSIONS_NEEDING_VALIDATION_SQL}) q
    LEFT JOIN (FROM ({LATEST_RESULTS_SQL}) WHERE kind = 'validation') USING (study_version_id))
SELECT id AS study_version_id, coalesce(v.passes_validation, success) AS passes_validation,
       CASE WHEN due.study_version_id IS NULL THEN 'skipped' WHEN success IS NULL THEN 'waiting'
            WHEN success THEN 'passed' ELSE 'failed' END AS action,
       status_code, coalesce(due.staged_files, 0) AS staged_files
FROM study_versions v LEFT JOIN due ON due.study_version_id = id
"""


def study_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import each available study's latest eligible version with fallback, and return the flags."""
    tables = TableFolder(spark, folder)
    site = trial_site(tables, FILES, STUDIES, VERSIONS, VERSION_FILES, OUTCOMES)
    attempts = importing.import_versions(site, TableContent(tables.bodies))
    return (
        site.state.read(VERSIONS)
        .selectExpr(
            "id AS study_version_id",
            "study_id",
            "loads_successfully",
            "currently_loaded",
        )
        .join(
            attempts.select("study_version_id", "attempt_no"),
            "study_version_id",
            "left",
        )
    )


STUDY_IMPORT_SQL = f"""
WITH attempts AS ({IMPORT_LADDER_SQL})
SELECT v.id AS study_version_id, v.study_id,
       coalesce(success, v.loads_successfully) AS loads_successfully,
       CASE WHEN success IS NOT NULL THEN success
            WHEN v.study_id IN (SELECT study_id FROM attempts WHERE success) THEN false
            WHEN v.study_id IN (SELECT study_id FROM attempts) AND v.currently_loaded THEN false
            ELSE v.currently_loaded END AS currently_loaded,
       attempt_no
FROM study_versions v LEFT JOIN attempts a ON a.study_version_id = v.id
"""


def study_import_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Run one import attempt per study per round, pause after round one, and resume from storage."""
    paused_site = trial_site(TableFolder(spark, folder), STUDIES, VERSIONS, OUTCOMES)
    importing.import_stepwise(paused_site, max_steps=1)
    resumed_site = Site(spark, paused_site.root, paused_site.settings)
    attempts = importing.import_stepwise(resumed_site)
    progress = importing.run_progress(attempts, resumed_site.state.read(VERSIONS))
    return progress.withColumnRenamed("attempt_no", "round_no")


STUDY_IMPORT_RESUME_SQL = f"""
WITH attempts AS ({IMPORT_LADDER_SQL}),
untouched AS (
    SELECT count(DISTINCT study_id) FROM study_versions
    WHERE currently_loaded AND study_id NOT IN (SELECT study_id FROM attempts))
SELECT attempt_no AS round_no, count(*) AS attempts, count(*) FILTER (success) AS successes,
       ((FROM untouched) + sum(count(*) FILTER (success)) OVER (ORDER BY attempt_no))::BIGINT
           AS studies_loaded
FROM attempts GROUP BY attempt_no
"""
