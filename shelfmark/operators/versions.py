"""Operators for study versions: sets of paths and content hashes, identified by a fingerprint."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.distributed.joins import skew_join
from shelfmark.operators.listing import STUDY_KEY
from shelfmark.operators.lookups import (
    with_study,
    with_study_by_name,
    with_version_by_hash,
)


def get_latest_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return each study's highest ``study_version_id``, its ``columns`` and ``version_count``."""
    return versions.groupBy("study_id").agg(
        expr("max(id) AS study_version_id"),
        *[expr(f"max_by({name}, id) AS {name}") for name in columns],
        expr("count(*) AS version_count"),
    )


def get_active_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return each study's latest loaded version. A ``version_count`` above 1 indicates bad data."""
    return get_latest_versions(versions.filter("currently_loaded"), *columns)


def loaded_studies(studies: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the studies that have a loaded version, with its id as ``study_version_id``."""
    active = get_active_versions(versions).drop("version_count")
    return studies.withColumnRenamed("id", "study_id").join(active, "study_id")


def resolve_versions(
    fingerprints: DataFrame, studies: DataFrame, versions: DataFrame
) -> DataFrame:
    """Classify each listed study's content as ``current``, ``reverted``, ``conflict`` or ``new``.

    Only new content needs a new version; reverted content resolves to its existing version. A study
    that lists one path with two hashes is in conflict, because its content is ambiguous.
    """
    joined = with_version_by_hash(with_study_by_name(fingerprints, studies), versions)
    latest = get_latest_versions(versions).selectExpr(
        "study_id", "study_version_id AS newest_id"
    )
    return skew_join(joined, latest, "study_id", "left").selectExpr(
        *STUDY_KEY,
        "aggregate_hash",
        "study_id",
        "version_id",
        """CASE WHEN last_version_id = newest_id THEN 'current'
                WHEN version_id IS NOT NULL THEN 'reverted'
                WHEN conflicting THEN 'conflict'
                ELSE 'new' END AS status""",
    )


def get_new_version_files(entries: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Return one row per listed path and hash for each new version, including access files."""
    return (
        skew_join(entries, new_versions, STUDY_KEY)
        .groupBy(*new_versions.columns, "file_path", "content_hash")
        .agg(expr("max_by(server_modified, entry_seq) AS file_modified_date"))
    )


def summarise_studies(
    studies: DataFrame,
    versions: DataFrame,
    version_files: DataFrame,
    access_log: DataFrame,
) -> DataFrame:
    """Return each study's version and access file counts, and its latest hash and file count."""
    file_counts = version_files.groupBy("study_version_id").agg(
        expr("count(*) AS newest_files")
    )
    latest = get_latest_versions(versions, "aggregate_hash").join(
        file_counts, "study_version_id", "left"
    )
    access_counts = access_log.groupBy("study_id").agg(expr("count(*) AS access_count"))
    return (
        studies.withColumnRenamed("id", "study_id")
        .join(latest, "study_id", "left")
        .join(access_counts, "study_id", "left")
        .selectExpr(
            *STUDY_KEY,
            "study_id",
            "available",
            "coalesce(version_count, 0) AS version_count",
            "aggregate_hash AS newest_hash",
            "coalesce(newest_files, 0) AS newest_files",
            "coalesce(access_count, 0) AS access_count",
        )
    )


def version_contents(
    versions: DataFrame, studies: DataFrame, version_files: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return file count, missing file count, total bytes and last modified time per version.

    Versions with no matching study are excluded.
    """
    totals = (
        skew_join(version_files, sizes, "file_id", "left")
        .groupBy("study_version_id")
        .agg(
            expr("count(*) AS file_count"),
            expr("count_if(size_bytes IS NULL) AS missing_files"),
            expr("sum(size_bytes) AS total_bytes"),
            expr("max(file_modified_date) AS last_modified"),
        )
    )
    version_keys = with_study(versions, studies).selectExpr(
        "id AS study_version_id", *STUDY_KEY
    )
    return version_keys.join(totals, "study_version_id", "left").fillna(
        0, ["file_count", "missing_files", "total_bytes"]
    )
