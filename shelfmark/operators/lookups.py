"""Bulk lookups of files, studies and versions.

Each lookup adds columns to an input DataFrame, which may contain any number of duplicate keys.
``how="left"`` keeps unmatched rows with nulls, ``"inner"`` drops them, and ``"left_semi"`` filters
without adding columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.distributed.joins import skew_join
from shelfmark.operators.listing import STUDY_KEY


def with_file_by_hash(df: DataFrame, files: DataFrame, how: str = "left") -> DataFrame:
    """Add ``file_id`` and ``stored_path`` from the oldest file with the same ``content_hash``."""
    by_hash = files.groupBy("content_hash").agg(
        expr("min(id) AS file_id"), expr("min_by(stored_path, id) AS stored_path")
    )
    return skew_join(df, by_hash, "content_hash", how)


def with_file(df: DataFrame, files: DataFrame, how: str = "left") -> DataFrame:
    """Add ``content_hash`` and ``stored_path`` by joining on ``file_id``."""
    return skew_join(df, files.withColumnRenamed("id", "file_id"), "file_id", how)


def get_stored_paths(df: DataFrame, files: DataFrame) -> DataFrame:
    """Return each distinct, catalogued ``file_id`` in ``df`` with its ``stored_path``."""
    paths = files.selectExpr("id AS file_id", "stored_path")
    return paths.join(df.select("file_id").distinct(), "file_id")


def with_study_by_name(
    df: DataFrame, studies: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``study_id`` by joining on ``org_name`` and ``study_name``."""
    ids = studies.groupBy(*STUDY_KEY).agg(expr("min(id) AS study_id"))
    return skew_join(df, ids, STUDY_KEY, how)


def with_study(df: DataFrame, studies: DataFrame, how: str = "inner") -> DataFrame:
    """Add the study's columns by joining on ``study_id``."""
    return skew_join(df, studies.withColumnRenamed("id", "study_id"), "study_id", how)


def with_version_by_hash(
    df: DataFrame, versions: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the first and last version id for a row's ``study_id`` and ``aggregate_hash``."""
    join_keys = ["study_id", "aggregate_hash"]
    ids = versions.groupBy(*join_keys).agg(
        expr("min(id) AS version_id"), expr("max(id) AS last_version_id")
    )
    return skew_join(df, ids, join_keys, how)


def with_version(df: DataFrame, versions: DataFrame, how: str = "inner") -> DataFrame:
    """Add the version's columns by joining on ``study_version_id``."""
    by_id = versions.withColumnRenamed("id", "study_version_id")
    return skew_join(df, by_id, "study_version_id", how)
