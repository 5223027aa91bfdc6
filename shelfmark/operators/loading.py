"""Select versions to validate and import, and derive status flag updates from the results.

The flags are nullable booleans: null (never attempted) differs from false (attempted and failed).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, desc, expr, lit

from shelfmark.distributed.joins import lookup_join, skew_join
from shelfmark.distributed.ordering import has_large_group, add_group_row_number
from shelfmark.functions.labels import IMPORT, VALIDATION, is_success
from shelfmark.functions.paths import link_path
from shelfmark.operators.lookups import with_study
from shelfmark.operators.versions import get_latest_versions
from shelfmark.schemas import VERSION_FLAGS
from shelfmark.workspace import materialize


def filter_by_kind(outcomes: DataFrame, kind: str) -> DataFrame:
    """Return the outcomes of the given kind."""
    return outcomes.filter(col("kind") == kind)


def get_latest_results(outcomes: DataFrame, kind: str) -> DataFrame:
    """Return each version's latest outcome of the given kind.

    Outcomes are ordered by id (arrival order) because timestamps are unreliable.
    """
    return (
        filter_by_kind(outcomes, kind)
        .groupBy("study_version_id")
        .agg(
            expr("max(id) AS outcome_id"),
            expr("max_by(status_code, id) AS status_code"),
            expr("max_by(time_added, id) AS time_added"),
        )
        .withColumn("success", is_success(col("status_code")))
    )


def with_tool_output(results: DataFrame, outcomes: DataFrame, kind: str) -> DataFrame:
    """Add ``tool_output`` to results. It is large, so it is joined last and only where needed."""
    join_keys = ["study_version_id", "outcome_id"]
    outputs = filter_by_kind(outcomes, kind).withColumnRenamed("id", "outcome_id")
    return lookup_join(
        results, outputs.select(*join_keys, "tool_output"), join_keys, "left"
    )


def get_pending_validations(
    versions: DataFrame, studies: DataFrame, only_studies: DataFrame | None = None
) -> DataFrame:
    """Return unvalidated versions of known studies, joined with their study's columns.

    ``only_studies`` restricts the result to the given ``study_id`` values.
    """
    if only_studies is not None:
        studies = studies.join(
            only_studies.selectExpr("study_id AS id").distinct(), "id"
        )
    pending = versions.filter("passes_validation IS NULL")
    return with_study(pending, studies).withColumnRenamed("id", "study_version_id")


def get_import_candidates(
    versions: DataFrame,
    studies: DataFrame,
    outcomes: DataFrame,
    require_pass: bool = False,
) -> DataFrame:
    """Return versions of available studies that have a validation outcome and no failed load.

    The validator is stricter than the importer, so versions that fail it are eligible by default.
    """
    eligible = versions.filter("loads_successfully IS NULL OR loads_successfully")
    if require_pass:
        eligible = eligible.filter("passes_validation")
    validated = (
        filter_by_kind(outcomes, VALIDATION)
        .selectExpr("study_version_id AS id")
        .distinct()
    )
    return with_study(
        eligible.join(validated, "id"), studies.filter("available"), "left_semi"
    )


def get_pending_imports(candidates: DataFrame) -> DataFrame:
    """Return each study's latest candidate, unless it is already loaded."""
    latest = get_latest_versions(candidates, "aggregate_hash", *VERSION_FLAGS)
    return latest.filter("currently_loaded IS NOT TRUE").drop("version_count")


def with_import_results(attempts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add each version's latest import result, treating a missing result as a failure."""
    results = get_latest_results(outcomes, IMPORT)
    return attempts.join(results, "study_version_id", "left").fillna({"success": False})


def import_ladder(candidates: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return a run's import attempts, from each study's latest candidate back to the first success.

    The results are already known, so no loop is needed: the attempts are the latest successful
    candidate and all newer ones, or every candidate if none succeeds.
    """
    ids = candidates.selectExpr(
        "study_id", "id AS study_version_id", "currently_loaded"
    )
    candidate_results = materialize(with_import_results(ids, outcomes))
    pending_studies = (
        candidate_results.groupBy("study_id")
        .agg(
            expr("max_by(currently_loaded, study_version_id) AS up_to_date"),
            expr("max(study_version_id) FILTER (WHERE success) AS first_to_load"),
        )
        .filter("up_to_date IS NOT TRUE")
    )
    attempts = (
        skew_join(candidate_results, pending_studies, "study_id")
        .filter("first_to_load IS NULL OR study_version_id >= first_to_load")
        .drop("currently_loaded", "up_to_date", "first_to_load")
    )
    split_groups = has_large_group(candidate_results, ["study_id"])
    numbered = add_group_row_number(
        attempts, ["study_id"], [desc("study_version_id")], "attempt_no", split_groups
    )
    return numbered.withColumn("attempt_no", expr("int(attempt_no)"))


def build_import_worklist(versions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all versions of studies pending import, with ``is_candidate`` set on eligible ones."""
    queued = skew_join(
        versions, get_pending_imports(candidates).select("study_id"), "study_id"
    )
    return queued.join(
        candidates.selectExpr("id", "true AS is_candidate"), "id", "left"
    )


def get_next_attempts(worklist: DataFrame) -> DataFrame:
    """Return the latest candidate for each study in the worklist, keeping all columns."""
    latest_row = expr(f"max_by(struct({', '.join(worklist.columns)}), id) AS newest")
    attempts = (
        worklist.filter("is_candidate")
        .groupBy("study_id")
        .agg(latest_row)
        .select("newest.*")
    )
    return attempts.withColumnRenamed("id", "study_version_id")


def get_remaining_worklist(worklist: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the unattempted versions of studies that failed, given one attempt per study."""
    failed = attempts.filter("NOT success").selectExpr(
        "study_id", "study_version_id AS tried"
    )
    return (
        skew_join(worklist, failed, "study_id")
        .filter("id != tried")
        .withColumn(
            "currently_loaded", expr("if(currently_loaded IS NULL, NULL, false)")
        )
        .drop("tried")
    )


def get_validation_updates(versions: DataFrame, results: DataFrame) -> DataFrame:
    """Return version rows that have a result, with ``passes_validation`` set to its ``success``."""
    flags = results.selectExpr("study_version_id AS id", "success AS passes_validation")
    return versions.drop("passes_validation").join(flags, "id")


def get_import_updates(versions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the version rows changed by the import attempts, with updated flags.

    An attempted version has both import flags set to its result. Any attempt marks the study's
    other versions as not loaded, but a null ``currently_loaded`` only becomes false once another
    version loads successfully.
    """
    results = attempts.selectExpr("study_version_id AS id", "success")
    studies = attempts.groupBy("study_id").agg(expr("bool_or(success) AS study_loaded"))
    return (
        skew_join(versions, studies, "study_id")
        .join(results, "id", "left")
        .selectExpr(
            "*",
            "coalesce(success, loads_successfully) AS loads",
            """CASE WHEN success IS NOT NULL THEN success
                    WHEN study_loaded OR currently_loaded IS NOT NULL THEN false END AS loaded""",
        )
        .filter("NOT (loads <=> loads_successfully AND loaded <=> currently_loaded)")
        .withColumns(
            {"loads_successfully": col("loads"), "currently_loaded": col("loaded")}
        )
        .select(*versions.columns)
    )


def get_load_updates(versions: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the row updates that make each target version its study's only loaded version.

    ``targets`` has one ``study_version_id`` per ``study_id``. The study's other versions have
    ``currently_loaded`` set to false, even if it was null.
    """
    return (
        skew_join(versions, targets.select("study_id", "study_version_id"), "study_id")
        .filter("currently_loaded IS DISTINCT FROM (id = study_version_id)")
        .withColumn("currently_loaded", expr("id = study_version_id"))
        .select(*versions.columns)
    )


def get_unload_updates(versions: DataFrame, study_ids: DataFrame) -> DataFrame:
    """Return the loaded versions of the given studies, with ``currently_loaded`` set to false."""
    studies = study_ids.select("study_id").distinct()
    loaded = skew_join(versions.filter("currently_loaded"), studies, "study_id")
    return loaded.withColumn("currently_loaded", lit(False))


def staging_manifest(
    version_files: DataFrame,
    files: DataFrame,
    link_dir: str,
    for_validation: DataFrame | None = None,
    for_import: DataFrame | None = None,
) -> DataFrame:
    """Return the links to stored files needed to stage the versions in one or both queues."""
    queues = [
        queue.select("study_version_id", lit(kind).alias("kind"))
        for kind, queue in ((VALIDATION, for_validation), (IMPORT, for_import))
        if queue is not None
    ]
    # Queues are usually small. Materialize them so Spark can decide whether to broadcast.
    staged_versions = materialize(
        reduce(DataFrame.union, queues)
        .groupBy("study_version_id")
        .agg(
            bool_or(col("kind") == VALIDATION).alias("for_validation"),
            bool_or(col("kind") == IMPORT).alias("for_import"),
        )
    )
    staged_files = skew_join(version_files, staged_versions, "study_version_id")
    return lookup_join(
        staged_files, files.withColumnRenamed("id", "file_id"), "file_id", "left"
    ).select(
        "study_version_id",
        "file_path",
        link_path("study_version_id", "file_path", link_dir).alias("link_path"),
        "stored_path",
        "for_validation",
        "for_import",
    )


def removals(attempts: DataFrame, meta_files: DataFrame, link_dir: str) -> DataFrame:
    """Return failed attempts that have the metadata file needed to remove them from the portal."""
    return (
        attempts.filter("NOT success")
        .join(meta_files, "study_version_id")
        .select(
            "study_version_id",
            "study_id",
            "attempt_no",
            link_path("study_version_id", "file_path", link_dir).alias("meta_path"),
            "identifier",
        )
    )
