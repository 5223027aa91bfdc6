"""Dashboard queries: base views, status page formatting and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfmark.distributed.joins import skew_join
from shelfmark.operators import dashboards
from shelfmark.plans.publish import publish_dashboards
from shelfmark.queries.context import SETTINGS, trial_site
from shelfmark.queries.history import VERSION_STATUS_SQL
from shelfmark.queries.loading import LATEST_RESULTS_SQL
from shelfmark.schemas import OUTCOMES, SECOND_LEVEL, STUDIES, TOP_LEVEL, VERSIONS
from shelfmark.sources.tables import TableFolder


def top_level_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each study's latest version, and whether an older one is loaded instead."""
    tables = TableFolder(spark, folder)
    return dashboards.top_level(tables.studies, tables.versions)


TOP_LEVEL_DASHBOARD_SQL = f"""
WITH ranked AS (
    SELECT *, count(*) FILTER (currently_loaded AND version_rank > 1)
                  OVER (PARTITION BY study_id) AS older_loaded
    FROM ({VERSION_STATUS_SQL})),
repeated AS (
    SELECT *, unnest(range(greatest(older_loaded, 1))) FROM ranked WHERE version_rank = 1)
SELECT org_id, org_name, study_id, study_name, available, study_version_id,
       version_rank::INT AS version_rank,
       passes_validation AS current_version_passes_validation,
       loads_successfully AS current_version_loads_successfully,
       currently_loaded AS current_version_loaded,
       CASE WHEN older_loaded > 0 THEN NOT coalesce(currently_loaded, false) END
           AS previous_version_loaded
FROM repeated
"""


def second_level_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detail view: every validation joined with its version's latest import."""
    tables = TableFolder(spark, folder)
    return dashboards.second_level(tables.versions, tables.outcomes)


SECOND_LEVEL_DASHBOARD_SQL = f"""
SELECT study_version_id, study_id, passes_validation, loads_successfully, currently_loaded,
       checked.id AS validation_id,
       coalesce(checked.status_code IN (0, 3), false) AS validation_success,
       checked.status_code AS validation_status_code, checked.time_added AS validation_time_added,
       latest.id AS import_id, latest.success AS import_success,
       latest.status_code AS import_status_code, latest.time_added AS import_time_added
FROM (FROM version_outcomes WHERE kind = 'validation') checked
LEFT JOIN (FROM ({LATEST_RESULTS_SQL}) WHERE kind = 'import') latest USING (study_version_id)
JOIN study_versions ON study_versions.id = study_version_id
"""


def top_level_page(spark: SparkSession, folder: str) -> DataFrame:
    """Format the overview for the status page, with yes/no labels and a CSS class per row."""
    return dashboards.top_level_page(top_level_dashboard(spark, folder))


TOP_LEVEL_PAGE_SQL = f"""
SELECT study_id, study_name,
       ['no', 'yes'][current_version_loaded::INT + 1] AS current_loaded,
       ['no', 'yes'][previous_version_loaded::INT + 1] AS previous_loaded,
       CASE WHEN 'yes' IN (current_loaded, previous_loaded) THEN 'positive'
            WHEN 'no' IN (current_loaded, previous_loaded) THEN 'negative' END AS row_class
FROM ({TOP_LEVEL_DASHBOARD_SQL})
"""


def second_level_page(spark: SparkSession, folder: str) -> DataFrame:
    """Format the detail view for the status page, with result labels, timestamps and links."""
    return dashboards.build_second_level_page(
        second_level_dashboard(spark, folder), SETTINGS.dashboard_url
    )


SECOND_LEVEL_PAGE_SQL = f"""
SELECT validation_id, study_id, study_version_id,
       CASE validation_status_code WHEN 0 THEN 'SUCCESS' WHEN 3 THEN 'WARNING' ELSE 'ERROR' END
           AS validation_result,
       CASE import_status_code WHEN 0 THEN 'SUCCESS' WHEN 3 THEN 'WARNING' ELSE 'ERROR' END
           AS import_result,
       CASE WHEN import_status_code IN (0, 1, 2, 3) THEN import_result ELSE '' END
           AS import_exit_label,
       CASE WHEN import_time_added BETWEEN 0 AND 253402300799
            THEN strftime(make_timestamp(import_time_added * 1000000), '%-d %b %Y %-H:%-M:%-S')
            END AS import_time,
       '/dashboard/validation/' || study_version_id || '.html' AS validation_link,
       '/dashboard/import/' || study_version_id || '.txt' AS import_link
FROM ({SECOND_LEVEL_DASHBOARD_SQL})
"""


def study_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation and import history of studies marked as failing in the overview."""
    tables = TableFolder(spark, folder)
    failing_studies = top_level_page(spark, folder).filter("row_class = 'negative'")
    return dashboards.drill_down(
        failing_studies, tables.versions, tables.outcomes
    ).select(
        "validation_id",
        "study_id",
        "study_name",
        "study_version_id",
        "validation_status_code",
        "import_id",
        "import_status_code",
    )


STUDY_DRILLDOWN_SQL = f"""
WITH failing AS (
    SELECT study_id, study_name FROM ({VERSION_STATUS_SQL}) GROUP BY ALL
    HAVING bool_or(version_rank = 1 AND NOT currently_loaded) AND NOT bool_or(currently_loaded))
SELECT validation_id, study_id, study_name, study_version_id,
       validation_status_code, import_id, import_status_code
FROM ({SECOND_LEVEL_DASHBOARD_SQL}) JOIN failing USING (study_id)
"""


def dashboard_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both views as JSON, then read back the overview with detail row counts per study."""
    site = trial_site(TableFolder(spark, folder), STUDIES, VERSIONS, OUTCOMES)
    publish_dashboards(site)
    overview = site.status.read(TOP_LEVEL)
    details = site.status.read(SECOND_LEVEL)
    detail_counts = details.groupBy("study_id").agg(
        expr("count(*) AS detail_rows"),
        expr("count_if(import_success = 1) AS detail_imported"),
    )
    return skew_join(overview, detail_counts, "study_id", "left").selectExpr(
        "study_id",
        "org_name",
        "study_name",
        "study_version_id",
        "available",
        "current_version_loaded",
        "previous_version_loaded",
        "coalesce(detail_rows, 0) AS detail_rows",
        "coalesce(detail_imported, 0) AS detail_imported",
    )


DASHBOARD_PUBLISH_SQL = f"""
WITH details AS ({SECOND_LEVEL_DASHBOARD_SQL})
SELECT study_id, org_name, study_name, study_version_id, available::INT AS available,
       current_version_loaded::INT AS current_version_loaded,
       previous_version_loaded::INT AS previous_version_loaded,
       (SELECT count(*) FROM details d WHERE d.study_id = t.study_id) AS detail_rows,
       (SELECT count(*) FROM details d WHERE d.study_id = t.study_id AND import_success)
           AS detail_imported
FROM ({TOP_LEVEL_DASHBOARD_SQL}) t
"""
