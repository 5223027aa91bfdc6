"""Reports and models based on validation and import outcomes."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import forecast, messages, outcomes
from shelfmark.plans.publish import export_import_logs
from shelfmark.queries.context import trial_site
from shelfmark.schemas import OUTCOMES
from shelfmark.sources.tables import TableFolder

PLACED_OUTCOMES_SQL = """
SELECT o.*, study_id, org_name
FROM version_outcomes o
JOIN study_versions v ON v.id = study_version_id JOIN studies s ON s.id = study_id
"""


def outcome_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count runs and successes of each tool per version, study, organisation and overall."""
    tables = TableFolder(spark, folder)
    return outcomes.outcome_stats(tables.outcomes, tables.versions, tables.studies)


OUTCOME_STATS_SQL = f"""
SELECT kind,
       CASE grouping(org_name, study_id, study_version_id)
           WHEN 0 THEN 'version' WHEN 1 THEN 'study' WHEN 3 THEN 'org' ELSE 'total' END AS grain,
       org_name, study_id, study_version_id,
       count(*) AS attempts, count(*) FILTER (status_code IN (0, 3)) AS successes,
       max(time_added) AS last_time, arg_max_null(status_code, id) AS last_status_code
FROM ({PLACED_OUTCOMES_SQL})
GROUP BY kind, ROLLUP (org_name, study_id, study_version_id)
"""


def validation_vs_import(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate import results against the latest validation result as of each import."""
    return outcomes.validation_vs_import(TableFolder(spark, folder).outcomes)


VALIDATION_VS_IMPORT_SQL = """
WITH labelled AS (
    SELECT *, CASE status_code WHEN 0 THEN 'SUCCESS' WHEN 3 THEN 'WARNING' ELSE 'ERROR' END AS word
    FROM version_outcomes),
validations AS (
    SELECT study_version_id, time_added, arg_max(word, id) AS word FROM labelled
    WHERE kind = 'validation' AND time_added IS NOT NULL GROUP BY ALL),
paired AS (
    SELECT coalesce(v.word, 'NONE') AS validation_label, i.word AS import_label
    FROM labelled i ASOF LEFT JOIN validations v
      ON v.study_version_id = i.study_version_id AND v.time_added <= i.time_added
    WHERE kind = 'import')
SELECT validation_label, import_label, count(*) AS imports,
       count(*) / sum(count(*)) OVER (PARTITION BY validation_label) AS share
FROM paired GROUP BY validation_label, import_label
"""


def time_to_load(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise latency from first validation to first successful import, per organisation."""
    tables = TableFolder(spark, folder)
    return outcomes.time_to_load(tables.outcomes, tables.versions, tables.studies)


TIME_TO_LOAD_SQL = f"""
WITH waits AS (
    SELECT org_name,
           min(time_added) FILTER (kind = 'import' AND status_code IN (0, 3))
               - min(time_added) FILTER (kind = 'validation') AS wait
    FROM ({PLACED_OUTCOMES_SQL}) GROUP BY org_name, study_version_id)
SELECT org_name, count(*) AS versions, sum(wait)::DOUBLE / count(*) AS mean_wait,
       list_sort(list(wait))[(count(*) + 1) // 2] AS median_wait,
       list_sort(list(wait))[(9 * count(*) + 9) // 10] AS p90_wait,
       max(wait) AS max_wait
FROM waits WHERE wait IS NOT NULL GROUP BY org_name
"""


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each study's streaks of consecutive import failures and whether it recovered."""
    tables = TableFolder(spark, folder)
    return outcomes.failure_streaks(tables.outcomes, tables.versions)


FAILURE_STREAKS_SQL = """
WITH imports AS (
    SELECT study_id, o.id, study_version_id, coalesce(status_code IN (0, 3), false) AS success,
           count(*) FILTER (status_code IN (0, 3)) OVER in_study AS successes_so_far,
           lead(study_version_id) OVER in_study AS next_version
    FROM version_outcomes o JOIN study_versions v ON v.id = study_version_id
    WHERE kind = 'import'
    WINDOW in_study AS (PARTITION BY study_id ORDER BY o.id))
SELECT study_id, min(id) AS first_import_id, max(id) AS last_import_id, count(*) AS failures,
       count(DISTINCT study_version_id) AS versions,
       arg_max_null(next_version, id) AS recovered_version_id
FROM imports WHERE NOT success GROUP BY study_id, successes_so_far
"""


def tool_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse tool output into log level, path and message, and count by message template."""
    return messages.count_messages(TableFolder(spark, folder).outcomes)


TOOL_MESSAGES_SQL = r"""
WITH split AS (
    SELECT kind, study_version_id, unnest(regexp_extract_all(tool_output, '[^\r\n]+')) AS line
    FROM version_outcomes),
parsed AS (
    SELECT *, regexp_extract(line, '^(INFO|WARNING|ERROR): (.*?): (.*)$',
                             ['log_level', 'path', 'message']) AS part
    FROM split)
SELECT kind, part.log_level, regexp_replace(part.message, '[0-9]+', '#', 'g') AS template,
       count(*) AS line_count, count(DISTINCT study_version_id) AS version_count,
       count(DISTINCT part.path) AS path_count
FROM parsed WHERE part.log_level <> '' GROUP BY ALL
"""


def import_log_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each version's text import log, one delimited entry per attempt, and read it back."""
    site = trial_site(TableFolder(spark, folder), OUTCOMES)
    return outcomes.build_version_logs(
        export_import_logs(site), site.settings.dashboard_url
    )


LOG_ENTRY_SQL = """
concat(repeat('=', 35), chr(10), time_added, chr(10),
       'import-study --study_directory /study_link_dir/', study_version_id, chr(10),
       tool_output, chr(10), repeat('=', 35), chr(10))
"""

IMPORT_LOG_EXPORT_SQL = f"""
SELECT study_version_id, '/dashboard/import/' || study_version_id || '.txt' AS log_path,
       count(*) AS attempts, string_agg({LOG_ENTRY_SQL}, '' ORDER BY id) AS log_text
FROM version_outcomes WHERE kind = 'import' GROUP BY study_version_id
"""


def failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster failed runs by tool output so failures with a common cause can be fixed together."""
    return messages.failure_causes(TableFolder(spark, folder).outcomes)


def predict_import_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on validation results and file lists to predict import failure probability."""
    tables = TableFolder(spark, folder)
    examples = forecast.build_version_examples(
        tables.versions, tables.outcomes, tables.version_files
    )
    return forecast.predict_failures(examples).select(
        "study_version_id", "split", "failed", "failure_probability"
    )
