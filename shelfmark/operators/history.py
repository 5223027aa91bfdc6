"""Track how a study's files change between versions, and which studies share them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from shelfmark.distributed.components import connected_components
from shelfmark.distributed.joins import skew_join
from shelfmark.distributed.ordering import (
    has_large_group,
    add_group_row_number,
    add_previous_value,
)
from shelfmark.functions.labels import change_type
from shelfmark.functions.paths import is_access_path
from shelfmark.operators.listing import STUDY_KEY
from shelfmark.operators.lookups import with_file, with_study, with_version
from shelfmark.operators.versions import loaded_studies, get_latest_versions
from shelfmark.schemas import VERSION_FLAGS
from shelfmark.workspace import materialize

# A file in more studies than this is treated as boilerplate, such as a licence, not shared data.
BOILERPLATE_THRESHOLD = 10


def version_status(studies: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each version of a known study with its flags. ``version_rank`` is 1 for the latest."""
    flags = versions.selectExpr("study_id", "id AS study_version_id", *VERSION_FLAGS)
    ranked = add_group_row_number(
        flags, ["study_id"], [desc("study_version_id")], "version_rank"
    )
    study_columns = ["org_id", "org_name", "study_id", "study_name", "available"]
    return with_study(ranked, studies).select(
        *study_columns, "study_version_id", "version_rank", *VERSION_FLAGS
    )


def fallback_versions(studies: DataFrame, versions: DataFrame) -> DataFrame:
    """Return loaded versions that aren't their study's latest, with the latest version's state."""
    latest_versions = with_study(get_latest_versions(versions, *VERSION_FLAGS), studies)
    loaded = versions.filter("currently_loaded").selectExpr(
        "study_id", "id AS loaded_version_id"
    )
    return (
        skew_join(loaded, latest_versions, "study_id")
        .filter("loaded_version_id < study_version_id")
        .selectExpr(
            "loaded_version_id",
            "study_id",
            *STUDY_KEY,
            "study_version_id AS newest_version_id",
            """CASE WHEN currently_loaded THEN 'loaded_too'
                    WHEN NOT loads_successfully THEN 'import_failed'
                    WHEN available IS NOT TRUE THEN 'study_unavailable'
                    WHEN passes_validation IS NULL THEN 'awaiting_validation'
                    ELSE 'awaiting_import' END AS newest_state""",
        )
    )


def version_diff(versions: DataFrame, version_files: DataFrame) -> DataFrame:
    """Return the paths that each version added, removed or changed since the previous version."""
    version_ids = versions.selectExpr("study_id", "id AS study_version_id")
    pairs = add_previous_value(
        version_ids,
        ["study_id"],
        ["study_version_id"],
        col("study_version_id"),
        "previous_version_id",
    )
    return diff_pairs(pairs.filter("previous_version_id IS NOT NULL"), version_files)


def diff_pairs(pairs: DataFrame, version_files: DataFrame) -> DataFrame:
    """Return the paths that differ for each (``previous_version_id``, ``study_version_id``) pair.

    ``version_files`` is scanned once: each row joins to the pairs with its version on either side.
    """
    unpivoted_pairs = pairs.selectExpr(
        "*",
        "stack(2, previous_version_id, false, study_version_id, true) AS (side_id, is_new)",
    )
    file_rows = version_files.selectExpr(
        "study_version_id AS side_id", "file_path", "file_id"
    )
    return (
        skew_join(file_rows, unpivoted_pairs, "side_id")
        .groupBy(*pairs.columns, "file_path")
        .agg(
            expr("max(file_id) FILTER (WHERE NOT is_new) AS old_file_id"),
            expr("max(file_id) FILTER (WHERE is_new) AS new_file_id"),
        )
        .filter("old_file_id IS DISTINCT FROM new_file_id")
        .select("*", change_type("old_file_id", "new_file_id"))
    )


def file_history(versions: DataFrame, version_files: DataFrame) -> DataFrame:
    """Return one row per maximal run of consecutive study versions with the same file at a path.

    Uses gaps and islands: within a run, the version number and the running count of versions
    containing the file increase together, so their difference identifies the run.
    """
    version_ids = versions.selectExpr("study_id", "id AS study_version_id")
    is_skewed = has_large_group(
        version_ids, ["study_id"]
    )  # No path is in more versions than its study has.
    numbered_versions = add_group_row_number(
        version_ids, ["study_id"], ["study_version_id"], "version_no", is_skewed
    )
    file_versions = skew_join(
        version_files.drop("file_modified_date"), numbered_versions, "study_version_id"
    )

    file_keys = ["study_id", "file_path", "file_id"]
    version_ranges = (
        add_group_row_number(
            file_versions, file_keys, ["version_no"], "times_held", is_skewed
        )
        .groupBy(*file_keys, expr("version_no - times_held AS spell"))
        .agg(
            expr("min(study_version_id) AS from_version_id"),
            expr("max(study_version_id) AS to_version_id"),
            expr("count(*) AS version_count"),
        )
    )
    latest_versions = get_latest_versions(versions).drop("version_count")
    return skew_join(version_ranges, latest_versions, "study_id").selectExpr(
        "study_id",
        "file_path",
        "from_version_id",
        "to_version_id",
        "file_id",
        "version_count",
        "to_version_id = study_version_id AS is_current",
    )


def loaded_drift(
    entries: DataFrame,
    studies: DataFrame,
    versions: DataFrame,
    version_files: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """For each loaded version, count the newer versions and the paths that differ from the share.

    ``entries`` are the file entries of one poll.
    """
    loaded = materialize(loaded_studies(studies, versions))
    share_files = skew_join(entries, loaded, STUDY_KEY).selectExpr(
        "study_id", "file_path", "content_hash AS listed_hash", "entry_seq"
    )
    loaded_version_files = skew_join(version_files, loaded, "study_version_id")
    portal_files = with_file(loaded_version_files, files).select(
        "study_id", "file_path", "file_id", "content_hash"
    )
    change_counts = (
        share_files.unionByName(portal_files, allowMissingColumns=True)
        .filter(~is_access_path("file_path"))
        .groupBy("study_id", "file_path")
        .agg(
            expr("count(entry_seq) > 0 AS listed"),
            expr("count(file_id) > 0 AS held"),
            expr("max_by(listed_hash, entry_seq) <=> max(content_hash) AS same"),
        )
        .groupBy("study_id")
        .agg(
            expr("count_if(NOT held) AS added"),
            expr("count_if(NOT listed) AS removed"),
            expr("count_if(listed AND held AND NOT same) AS changed"),
        )
    )
    version_lag = (
        skew_join(versions, loaded, "study_id")
        .groupBy("study_id", col("study_version_id").alias("loaded_version_id"))
        .agg(expr("count_if(id > study_version_id) AS versions_behind"))
    )
    return version_lag.join(change_counts, "study_id", "left").fillna(0)


def find_shared_data_groups(
    studies: DataFrame,
    versions: DataFrame,
    version_files: DataFrame,
    boilerplate_threshold: int = BOILERPLATE_THRESHOLD,
) -> DataFrame:
    """Group the studies that share a data file, directly or transitively.

    Each study containing a file is linked only to the lowest study ID containing it, which gives
    the same connected components as linking every pair.
    """
    known_versions = with_study(versions, studies, "left_semi")
    data_files = version_files.filter(~is_access_path("file_path"))
    study_files = (
        with_version(data_files, known_versions)
        .select("file_id", "study_id")
        .distinct()
    )
    shared_files = (
        study_files.groupBy("file_id")
        .agg(expr("min(study_id) AS first_holder"), expr("count(*) AS holders"))
        .filter(col("holders").between(2, boilerplate_threshold))
    )
    components = connected_components(
        skew_join(study_files, shared_files, "file_id"), "study_id", "first_holder"
    )
    study_groups = studies.join(components, expr("id = node"), "left").selectExpr(
        "id AS study_id", "coalesce(component, id) AS group_id"
    )
    group_counts = components.groupBy(col("component").alias("group_id")).count()
    return skew_join(study_groups, group_counts, "group_id", "left").selectExpr(
        "study_id", "group_id", "coalesce(count, 0) + 1 AS group_size"
    )
