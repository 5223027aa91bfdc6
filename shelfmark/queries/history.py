"""Reports on study version history and content shared between studies."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import history
from shelfmark.queries.catalog import (
    IS_ACCESS_SQL,
    LOADED_FILES_SQL,
    LOADED_STUDIES_SQL,
)
from shelfmark.queries.context import get_latest_poll
from shelfmark.queries.listing import NEWEST_ENTRIES_SQL
from shelfmark.sources.tables import TableFolder


def version_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return all versions of each known study with their status flags, ranked latest first."""
    tables = TableFolder(spark, folder)
    return history.version_status(tables.studies, tables.versions)


VERSION_STATUS_SQL = """
SELECT org_id, org_name, study_id, study_name, available, v.id AS study_version_id,
       row_number() OVER (PARTITION BY study_id ORDER BY v.id DESC) AS version_rank,
       passes_validation, loads_successfully, currently_loaded
FROM studies s JOIN study_versions v ON v.study_id = s.id
"""


def fallback_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return older versions loaded in the portal, with the state of the study's latest version."""
    tables = TableFolder(spark, folder)
    return history.fallback_versions(tables.studies, tables.versions)


FALLBACK_VERSIONS_SQL = f"""
WITH ranked AS ({VERSION_STATUS_SQL})
SELECT older.study_version_id AS loaded_version_id, study_id, newest.org_name, newest.study_name,
       newest.study_version_id AS newest_version_id,
       CASE WHEN newest.currently_loaded THEN 'loaded_too'
            WHEN NOT newest.loads_successfully THEN 'import_failed'
            WHEN newest.available IS NOT TRUE THEN 'study_unavailable'
            WHEN newest.passes_validation IS NULL THEN 'awaiting_validation'
            ELSE 'awaiting_import' END AS newest_state
FROM ranked older JOIN ranked newest USING (study_id)
WHERE newest.version_rank = 1 AND older.version_rank > 1 AND older.currently_loaded
"""


def version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files added, removed or changed between consecutive versions of each study."""
    tables = TableFolder(spark, folder)
    return history.version_diff(tables.versions, tables.version_files).select(
        "study_version_id",
        "file_path",
        "study_id",
        "previous_version_id",
        "change",
        "old_file_id",
        "new_file_id",
    )


VERSION_DIFF_SQL = """
WITH pairs AS (
    SELECT id, study_id, lag(id) OVER (PARTITION BY study_id ORDER BY id) AS previous_version_id
    FROM study_versions QUALIFY previous_version_id IS NOT NULL),
paths AS (
    SELECT pairs.*, file_path FROM pairs JOIN study_version_files ON study_version_id = id
    UNION
    SELECT pairs.*, file_path
    FROM pairs JOIN study_version_files ON study_version_id = previous_version_id)
SELECT p.id AS study_version_id, p.file_path, study_id, previous_version_id,
       CASE WHEN o.file_id IS NULL THEN 'added'
            WHEN n.file_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.file_id AS old_file_id, n.file_id AS new_file_id
FROM paths p
LEFT JOIN study_version_files o
    ON o.study_version_id = previous_version_id AND o.file_path = p.file_path
LEFT JOIN study_version_files n ON n.study_version_id = p.id AND n.file_path = p.file_path
WHERE o.file_id IS DISTINCT FROM n.file_id
"""


def file_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the content history of each path as version ranges."""
    tables = TableFolder(spark, folder)
    return history.file_history(tables.versions, tables.version_files)


FILE_HISTORY_SQL = """
WITH ordered AS (
    SELECT id, study_id, lag(id) OVER (PARTITION BY study_id ORDER BY id) AS previous,
           id = max(id) OVER (PARTITION BY study_id) AS newest
    FROM study_versions),
starts AS (
    SELECT *, (lag(id) OVER same_file = previous) IS NOT TRUE AS starts_spell
    FROM ordered JOIN study_version_files ON study_version_id = id
    WINDOW same_file AS (PARTITION BY study_id, file_path, file_id ORDER BY id)),
spells AS (
    SELECT *, max(id) FILTER (starts_spell) OVER same_file AS from_version_id
    FROM starts WINDOW same_file AS (PARTITION BY study_id, file_path, file_id ORDER BY id))
SELECT study_id, file_path, from_version_id, max(id) AS to_version_id, file_id,
       count(*) AS version_count, bool_or(newest) AS is_current
FROM spells GROUP BY ALL
"""


def loaded_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift between each study's loaded version and the latest share listing."""
    tables = TableFolder(spark, folder)
    entries = get_latest_poll(tables).files
    return history.loaded_drift(
        entries, tables.studies, tables.versions, tables.version_files, tables.files
    )


LOADED_DRIFT_SQL = f"""
WITH loaded AS ({LOADED_STUDIES_SQL}),
on_share AS (
    SELECT study_id, file_path, arg_max(content_hash, entry_seq) AS listed_hash
    FROM ({NEWEST_ENTRIES_SQL}) JOIN loaded USING (org_name, study_name) GROUP BY ALL),
paths AS (
    SELECT study_id, listed_hash, file_id, content_hash
    FROM on_share FULL JOIN ({LOADED_FILES_SQL}) USING (study_id, file_path)
    WHERE NOT {IS_ACCESS_SQL})
SELECT l.study_id, study_version_id AS loaded_version_id,
       (SELECT count(*) FROM study_versions v
        WHERE v.study_id = l.study_id AND v.id > l.study_version_id) AS versions_behind,
       count(listed_hash) FILTER (file_id IS NULL) AS added,
       count(file_id) FILTER (listed_hash IS NULL) AS removed,
       count(file_id) FILTER (listed_hash IS NOT NULL AND listed_hash IS DISTINCT FROM content_hash)
           AS changed
FROM loaded l LEFT JOIN paths p ON p.study_id = l.study_id
GROUP BY l.study_id, l.study_version_id
"""


def shared_data_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group studies by shared content to assess the impact of a withdrawn or faulty dataset."""
    tables = TableFolder(spark, folder)
    return history.find_shared_data_groups(
        tables.studies, tables.versions, tables.version_files
    )


SHARED_DATA_GROUPS_SQL = f"""
WITH RECURSIVE held AS (
    SELECT file_id, study_id
    FROM study_version_files
    JOIN study_versions v ON v.id = study_version_id JOIN studies s ON s.id = study_id
    WHERE NOT {IS_ACCESS_SQL}
    GROUP BY file_id, study_id QUALIFY count(*) OVER (PARTITION BY file_id) <= 10),
links AS (
    SELECT DISTINCT a.study_id AS here, b.study_id AS there
    FROM held a JOIN held b USING (file_id)),
reach AS (
    SELECT id AS study_id, id AS reached FROM studies
    UNION
    SELECT study_id, there FROM reach JOIN links ON here = reached)
SELECT study_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY study_id
"""
