"""Reports on validation and import outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    when,
)

from shelfmark.distributed.joins import skew_join
from shelfmark.distributed.ordering import add_previous_value, add_running_total
from shelfmark.functions.labels import (
    CLEAN_EXIT,
    IMPORT,
    VALIDATION,
    WARNING_EXIT,
    day_start,
    is_success,
    format_log_entry,
    status_label,
)
from shelfmark.functions.paths import log_link
from shelfmark.operators.loading import filter_by_kind
from shelfmark.operators.lookups import with_study, with_version
from shelfmark.workspace import materialize


def outcome_stats(
    outcomes: DataFrame, versions: DataFrame, studies: DataFrame
) -> DataFrame:
    """Count runs and successes of each kind per version, study, organisation and in total."""
    per_version = outcomes.groupBy("kind", "study_version_id").agg(
        expr("count(*) AS attempts"),
        count_if(is_success(col("status_code"))).alias("successes"),
        expr("max(time_added) AS last_time"),
        expr("max(id) AS last_id"),
        expr("max_by(status_code, id) AS last_status_code"),
    )
    enriched = with_version(per_version, with_study(versions, studies))
    levels = ["kind", "org_name", "study_id", "study_version_id"]
    totals = enriched.groupingSets(
        [levels[:depth] for depth in (4, 3, 2, 1)], *levels
    ).agg(
        expr("sum(attempts) AS attempts"),
        expr("sum(successes) AS successes"),
        expr("max(last_time) AS last_time"),
        expr("max_by(last_status_code, last_id) AS last_status_code"),
    )
    return totals.selectExpr(
        "kind",
        """CASE WHEN org_name IS NULL THEN 'total'
                WHEN study_id IS NULL THEN 'org'
                WHEN study_version_id IS NULL THEN 'study'
                ELSE 'version' END AS grain""",
        "* EXCEPT (kind)",
    )


def daily_counts(outcomes: DataFrame) -> DataFrame:
    """Count clean, warning and failed runs per kind and UTC day, for batch or streaming input."""
    code = col("status_code")
    return outcomes.groupBy(
        "kind", day_start(col("time_added")).alias("day_start")
    ).agg(
        count("*").alias("runs"),
        count_if(code == CLEAN_EXIT).alias("clean"),
        count_if(code == WARNING_EXIT).alias("warnings"),
        count_if(~is_success(code)).alias("errors"),
    )


def validation_vs_import(outcomes: DataFrame) -> DataFrame:
    """Cross-tabulate import results against the latest validation result at import time.

    The as-of join orders both kinds of event by time within each version, then takes the last
    validation that precedes each import.
    """
    is_import = col("kind") == IMPORT
    is_dated_validation = (col("kind") == VALIDATION) & isnotnull("time_added")
    events = outcomes.filter(is_import | is_dated_validation).select(
        "study_version_id",
        "time_added",
        is_import.alias("is_import"),
        "id",
        status_label(col("status_code")).alias("label"),
    )
    with_last_validation = add_previous_value(
        events,
        ["study_version_id"],
        ["time_added", "is_import", "id"],
        expr("if(is_import, NULL, label)"),
        "known",
    )
    counts = (
        with_last_validation.filter("is_import")
        .selectExpr(
            "coalesce(known, 'NONE') AS validation_label", "label AS import_label"
        )
        .groupBy("validation_label", "import_label")
        .agg(expr("count(*) AS imports"))
    )
    # The window is cheap: at most twelve rows remain after aggregation.
    label_total = F.sum("imports").over(Window.partitionBy("validation_label"))
    return counts.withColumn("share", col("imports") / label_total)


def time_to_load(
    outcomes: DataFrame, versions: DataFrame, studies: DataFrame
) -> DataFrame:
    """Summarise how long versions wait to be loaded, per organisation.

    The wait is the number of seconds from a version's first validation to its first successful
    import. Quantiles are exact. They are computed from a cumulative count over each organisation's
    distinct wait times, which avoids collecting a large organisation's values in one partition.
    """
    kind, time = col("kind"), col("time_added")
    is_loaded = (kind == IMPORT) & is_success(col("status_code"))
    wait = F.min(when(is_loaded, time)) - F.min(when(kind == VALIDATION, time))
    waits = (
        outcomes.groupBy("study_version_id")
        .agg(wait.alias("wait"))
        .filter("wait IS NOT NULL")
    )
    enriched = with_version(waits, with_study(versions, studies))
    histogram = materialize(enriched.groupBy("org_name", "wait").count())

    totals = histogram.groupBy("org_name").agg(expr("sum(count) AS versions"))
    cumulative = add_running_total(
        histogram, ["org_name"], ["wait"], col("count"), "reached"
    )
    return (
        skew_join(cumulative, totals, "org_name")
        .groupBy("org_name", "versions")
        .agg(
            expr(
                "double(sum(CAST(wait AS DECIMAL(19)) * count)) / versions AS mean_wait"
            ),
            expr("min(wait) FILTER (WHERE 2 * reached >= versions) AS median_wait"),
            expr("min(wait) FILTER (WHERE 10 * reached >= 9 * versions) AS p90_wait"),
            expr("max(wait) AS max_wait"),
        )
    )


def failure_streaks(outcomes: DataFrame, versions: DataFrame) -> DataFrame:
    """Summarise each study's consecutive failed imports, grouped by the next successful import."""
    imports = with_version(filter_by_kind(outcomes, IMPORT), versions).select(
        "study_id",
        "id",
        "study_version_id",
        is_success(col("status_code")).alias("success"),
    )
    successful_import = expr("if(success, struct(id, study_version_id), NULL)")
    return (
        add_previous_value(
            imports, ["study_id"], [desc("id")], successful_import, "recovery"
        )
        .filter("NOT success")
        .groupBy("study_id", "recovery")
        .agg(
            expr("min(id) AS first_import_id"),
            expr("max(id) AS last_import_id"),
            expr("count(*) AS failures"),
            expr("count(DISTINCT study_version_id) AS versions"),
        )
        .selectExpr(
            "* EXCEPT (recovery)", "recovery.study_version_id AS recovered_version_id"
        )
    )


def format_log_entries(outcomes: DataFrame, link_dir: str) -> DataFrame:
    """Format each import as a delimited log ``entry`` with its time, command and output."""
    return filter_by_kind(outcomes, IMPORT).select(
        "study_version_id",
        expr("id AS import_id"),
        format_log_entry(link_dir).alias("entry"),
    )


def build_version_logs(entries: DataFrame, dashboard_url: str) -> DataFrame:
    """Concatenate each version's entries into the log text shown on the status page.

    The text must fit in one row. For a longer log, filter the stored entries by version instead.
    """
    sorted_entries = expr("sort_array(collect_list(struct(import_id, entry))).entry")
    return entries.groupBy("study_version_id").agg(
        log_link("study_version_id", dashboard_url).alias("log_path"),
        count("*").alias("attempts"),
        array_join(sorted_entries, "").alias("log_text"),
    )
