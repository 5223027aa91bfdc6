"""Build the two dashboard views and format them for the status page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from shelfmark.distributed.joins import skew_join
from shelfmark.distributed.ordering import global_sort
from shelfmark.functions import labels
from shelfmark.functions.labels import IMPORT, VALIDATION
from shelfmark.functions.paths import log_link, report_link
from shelfmark.operators.loading import get_latest_results, filter_by_kind
from shelfmark.operators.lookups import with_version
from shelfmark.schemas import SECOND_LEVEL, TOP_LEVEL

# Display headings for the columns shown on the status page.
PAGE_HEADINGS = {
    "study_name": "Study",
    "current_loaded": "Current Version Loaded",
    "previous_loaded": "Previous Version Loaded",
    "import_time": "Import Time Added",
    "validation_result": "Validation Results",
    "import_result": "Import Results",
}


def top_level(
    studies: DataFrame, versions: DataFrame, in_page_order: bool = False
) -> DataFrame:
    """Return each study's latest version, and whether an older one is loaded instead.

    A study gets one row for each older version that is loaded, or a single row if none is, so
    duplicate rows indicate a study with several loaded versions.
    """
    summary = versions.groupBy("study_id").agg(
        expr("max(id) AS study_version_id"),
        expr("max_by(passes_validation, id) AS current_version_passes_validation"),
        expr("max_by(loads_successfully, id) AS current_version_loads_successfully"),
        expr("max_by(currently_loaded, id) AS current_version_loaded"),
        expr("min(id) FILTER (WHERE currently_loaded) < max(id) AS older_loaded"),
    )
    overview = studies.withColumnRenamed("id", "study_id").join(summary, "study_id")
    view = (
        skew_join(
            versions.select("study_id", "id", "currently_loaded"), overview, "study_id"
        )
        .filter("if(id = study_version_id, older_loaded IS NOT TRUE, currently_loaded)")
        .selectExpr(
            "*",
            "1 AS version_rank",
            "if(older_loaded, current_version_loaded IS NOT TRUE, NULL) AS previous_version_loaded",
        )
    )
    if (
        in_page_order
    ):  # The last sort key lets one study's duplicate rows span several partitions.
        view = global_sort(view, [*map(desc, ["org_id", "study_id", "id"])])
    return view.select(*TOP_LEVEL.columns)


def second_level(
    versions: DataFrame, outcomes: DataFrame, in_page_order: bool = False
) -> DataFrame:
    """Return every validation of every known version, joined to that version's latest import."""
    validations = filter_by_kind(outcomes, VALIDATION).selectExpr(
        "study_version_id",
        "id AS validation_id",
        "status_code AS validation_status_code",
        "time_added AS validation_time_added",
    )
    imports = get_latest_results(outcomes, IMPORT).selectExpr(
        "study_version_id AS id",
        "outcome_id AS import_id",
        "success AS import_success",
        "status_code AS import_status_code",
        "time_added AS import_time_added",
    )
    view = with_version(validations, versions.join(imports, "id", "left"))
    if in_page_order:
        view = global_sort(
            view, [*map(desc, ["study_id", "study_version_id", "validation_id"])]
        )
    validation_success = labels.is_success(col("validation_status_code"))
    return view.withColumn("validation_success", validation_success).select(
        *SECOND_LEVEL.columns
    )


def top_level_page(overview: DataFrame) -> DataFrame:
    """Format the top-level view with yes/no labels and a class that sets each row's colour."""
    current = col("current_version_loaded")
    previous = col("previous_version_loaded")
    return overview.select(
        "study_id",
        "study_name",
        labels.yes_no(current).alias("current_loaded"),
        labels.yes_no(previous).alias("previous_loaded"),
        labels.row_class(current, previous).alias("row_class"),
    )


def build_second_level_page(details: DataFrame, dashboard_url: str) -> DataFrame:
    """Format the second-level view with status labels, readable timestamps and report links."""
    import_code = col("import_status_code")
    return details.select(
        "validation_id",
        "study_id",
        "study_version_id",
        labels.status_label(col("validation_status_code")).alias("validation_result"),
        labels.status_label(import_code).alias("import_result"),
        labels.exit_label(import_code).alias("import_exit_label"),
        labels.epoch_label(col("import_time_added")).alias("import_time"),
        report_link("study_version_id", dashboard_url).alias("validation_link"),
        log_link("study_version_id", dashboard_url).alias("import_link"),
    )


def with_headings(page: DataFrame) -> DataFrame:
    """Rename a page's columns to their display headings, for export to a spreadsheet."""
    return page.withColumnsRenamed(PAGE_HEADINGS)


def drill_down(
    selected_studies: DataFrame, versions: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the second-level rows for each selected ``study_id``, with its ``study_name``."""
    study_names = selected_studies.select("study_id", "study_name").distinct()
    return skew_join(second_level(versions, outcomes), study_names, "study_id")
