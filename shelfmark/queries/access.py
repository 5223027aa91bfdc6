"""Reports and jobs on access files."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.distributed.ordering import add_group_row_number
from shelfmark.functions.text import EMAIL_PATTERN
from shelfmark.operators import access
from shelfmark.operators.bodies import parse_texts
from shelfmark.operators.listing import STUDY_KEY
from shelfmark.operators.lookups import get_stored_paths, with_file
from shelfmark.operators.versions import loaded_studies
from shelfmark.plans.catalog_sync import CatalogTransaction
from shelfmark.plans.portal_sync import lists_in_force
from shelfmark.queries.catalog import IS_ACCESS_SQL, LOADED_STUDIES_SQL
from shelfmark.queries.content import FETCH_PLAN_SQL
from shelfmark.queries.context import SETTINGS, get_latest_poll, trial_site
from shelfmark.queries.listing import NEWEST_ENTRIES_SQL
from shelfmark.queries.metadata import (
    EDGE_SPACE_SQL,
    FILE_TEXTS_SQL,
    LINES_SQL,
    VERSION_META_FILE_SQL,
    get_all_meta_files,
)
from shelfmark.schemas import ACCESS_LOG, FILES, STUDIES
from shelfmark.sources.content import TableContent
from shelfmark.sources.tables import TableFolder
from shelfmark.workspace import run_in_parallel, materialize


def access_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all access file lines, flagging invalid email addresses so owners can fix them."""
    tables = TableFolder(spark, folder)
    file_ids = access.get_access_file_ids(tables.access_log, tables.version_files)
    return parse_texts(
        get_stored_paths(file_ids, tables.files), tables.bodies, access.access_lines
    )


ACCESS_FILE_IDS_SQL = f"""
SELECT file_id FROM study_access UNION SELECT file_id FROM study_version_files WHERE {IS_ACCESS_SQL}
"""

ACCESS_FILE_LINES_SQL = f"""
WITH split AS (
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_replace(unnest(lines), {EDGE_SPACE_SQL}, '', 'g') AS line_text
    FROM (SELECT file_id, {LINES_SQL} AS lines FROM ({FILE_TEXTS_SQL})
          WHERE file_id IN ({ACCESS_FILE_IDS_SQL})))
SELECT *, regexp_full_match(line_text, '{EMAIL_PATTERN}') AS is_email FROM split
"""


def access_file_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each access file. A file is valid only if every line is an email address."""
    tables = TableFolder(spark, folder)
    file_ids = access.get_access_file_ids(tables.access_log, tables.version_files)
    return access.validate_access_files(file_ids, tables.files, tables.bodies)


ACCESS_FILE_VALIDITY_SQL = f"""
WITH counts AS (
    SELECT file_id, count(line_no) AS line_count, count(*) FILTER (NOT is_email) AS bad_lines
    FROM ({FILE_TEXTS_SQL}) LEFT JOIN ({ACCESS_FILE_LINES_SQL}) USING (file_id)
    GROUP BY file_id)
SELECT file_id, line_count, bad_lines,
       CASE WHEN line_count IS NULL THEN 'unreadable'
            WHEN bad_lines > 0 THEN 'invalid' ELSE 'valid' END AS verdict
FROM ({ACCESS_FILE_IDS_SQL}) LEFT JOIN counts USING (file_id)
"""


def register_access(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the latest poll's access files and append the new, valid ones to the access log."""
    tables = TableFolder(spark, folder)
    txn = CatalogTransaction(
        trial_site(tables, FILES, STUDIES, ACCESS_LOG), get_latest_poll(tables)
    )
    content = TableContent(tables.bodies)
    plan, _ = run_in_parallel(
        spark, lambda: txn.plan_downloads(content), txn.merge_studies
    )
    access_statuses, _ = run_in_parallel(
        spark,
        lambda: materialize(txn.judge_access(plan)),
        lambda: txn.merge_files(plan),
    )
    txn.add_access(txn.number_new_access(access_statuses))
    txn.commit()
    return add_group_row_number(
        access_statuses, [*STUDY_KEY, "status"], ["first_seq"], "place"
    ).selectExpr(
        *STUDY_KEY,
        "content_hash",
        "status",
        "if(status = 'added', int(place), NULL) AS append_no",
    )


REGISTER_ACCESS_SQL = f"""
WITH offered AS (
    SELECT org_name, study_name, content_hash, min(entry_seq) AS first_seq
    FROM ({NEWEST_ENTRIES_SQL}) WHERE {IS_ACCESS_SQL} GROUP BY ALL),
opened AS (
    SELECT offered.*, action, try(decode(body)) AS text
    FROM offered
    JOIN ({FETCH_PLAN_SQL}) USING (content_hash)
    LEFT JOIN stored_bodies ON stored_path = target_path),
logged AS (
    SELECT DISTINCT org_name, study_name, content_hash, true AS in_log
    FROM study_access JOIN studies s ON s.id = study_id JOIN catalog_files f ON f.id = file_id),
judged AS (
    SELECT org_name, study_name, content_hash, first_seq,
           CASE WHEN action = 'fetch' THEN 'no_body'
                WHEN text IS NULL OR list_contains(
                    [regexp_full_match(regexp_replace(line, {EDGE_SPACE_SQL}, '', 'g'),
                                       '{EMAIL_PATTERN}') FOR line IN {LINES_SQL}],
                    false) THEN 'invalid'
                WHEN in_log THEN 'known' ELSE 'added' END AS status
    FROM opened LEFT JOIN logged USING (org_name, study_name, content_hash))
SELECT org_name, study_name, content_hash, status,
       CASE WHEN status = 'added' THEN count(*) FILTER (status = 'added')
           OVER (PARTITION BY org_name, study_name ORDER BY first_seq) END::INT AS append_no
FROM judged
"""


def latest_access_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest registered access file for each study."""
    tables = TableFolder(spark, folder)
    return with_file(
        access.get_latest_access_files(tables.access_log), tables.files
    ).select(
        "study_id",
        "access_id",
        "file_id",
        "content_hash",
        "stored_path",
        "registrations",
    )


LATEST_ACCESS_FILE_SQL = """
SELECT study_id, a.id AS access_id, file_id, content_hash, stored_path,
       count(*) OVER (PARTITION BY study_id) AS registrations
FROM study_access a LEFT JOIN catalog_files f ON f.id = file_id
QUALIFY a.id = max(a.id) OVER (PARTITION BY study_id)
"""


def allowed_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loaded study's allowed emails: admins plus those in its latest access file."""
    tables = TableFolder(spark, folder)
    loaded_ids = loaded_studies(tables.studies, tables.versions).select("study_id")
    access_lists = access.with_access_lists(
        loaded_ids, *lists_in_force(tables, TableContent(tables.bodies))
    )
    return access.allowed_emails(access_lists, SETTINGS.admins)


ACCESS_EMAILS_SQL = f"""
SELECT DISTINCT file_id, line_text AS email FROM ({ACCESS_FILE_LINES_SQL}) WHERE line_text <> ''
"""

ALLOWED_EMAILS_SQL = f"""
WITH loaded AS ({LOADED_STUDIES_SQL}),
named AS (
    SELECT study_id, email, true AS in_file
    FROM loaded
    JOIN ({LATEST_ACCESS_FILE_SQL}) USING (study_id) JOIN ({ACCESS_EMAILS_SQL}) USING (file_id)),
standing AS (SELECT study_id, unnest({list(SETTINGS.admins)}) AS email FROM loaded)
SELECT study_id, email, email IN {SETTINGS.admins} AS is_admin, in_file IS NOT NULL AS in_file
FROM named FULL JOIN standing USING (study_id, email)
"""


def access_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail of emails added to or removed from each study's access list."""
    tables = TableFolder(spark, folder)
    return access.access_changes(tables.access_log, tables.files, tables.bodies)


ACCESS_CHANGES_SQL = f"""
WITH emails AS ({ACCESS_EMAILS_SQL}),
steps AS (
    SELECT id AS access_id, study_id, file_id AS this_file,
           lag(file_id) OVER (PARTITION BY study_id ORDER BY id) AS last_file
    FROM study_access SEMI JOIN ({FILE_TEXTS_SQL}) USING (file_id)),
now_in AS (SELECT access_id, email, study_id FROM steps JOIN emails ON file_id = this_file),
was_in AS (SELECT access_id, email, study_id FROM steps JOIN emails ON file_id = last_file)
SELECT *, 'added' AS change FROM (FROM now_in EXCEPT FROM was_in)
UNION ALL
SELECT *, 'removed' FROM (FROM was_in EXCEPT FROM now_in)
"""


def access_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report for each study why access cannot be granted, or ``ok`` if it can."""
    tables = TableFolder(spark, folder)
    invalid = access.versions_with_invalid_access(
        tables.version_files, tables.files, tables.bodies
    )
    return access.access_report(
        tables.studies,
        tables.versions,
        tables.access_log,
        get_all_meta_files(tables),
        invalid,
    )


ACCESS_REPORT_SQL = f"""
WITH faulty AS (
    SELECT study_version_id
    FROM study_version_files JOIN ({ACCESS_FILE_VALIDITY_SQL}) USING (file_id)
    WHERE {IS_ACCESS_SQL} AND verdict <> 'valid')
SELECT id AS study_id, study_version_id AS active_version_id, identifier,
       CASE WHEN study_version_id IS NULL THEN 'no_active_version'
            WHEN file_id IS NULL THEN 'no_meta'
            WHEN identifier IS NULL THEN 'no_identifier'
            WHEN study_version_id IN (FROM faulty) THEN 'invalid_access'
            WHEN id NOT IN (SELECT study_id FROM study_access) THEN 'no_access_file'
            ELSE 'ok' END AS reason
FROM studies
LEFT JOIN ({LOADED_STUDIES_SQL}) loaded ON loaded.study_id = id
LEFT JOIN ({VERSION_META_FILE_SQL}) USING (study_version_id)
"""
