"""The fingerprint that identifies a version: SHA-256 over its sorted ``path + hash`` strings.

Access files are excluded. Along with its ``aggregate_hash``, each result has the number of
``versioned_files`` that were hashed, and is ``conflicting`` if any path has more than one hash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    concat,
    count_if,
    expr,
    isnull,
    octet_length,
    sort_array,
    transform,
    when,
)

from shelfmark.distributed.digests import sorted_text_digest
from shelfmark.distributed.groups import build_large_group_filter
from shelfmark.functions.paths import is_access_path
from shelfmark.operators.listing import STUDY_KEY
from shelfmark.operators.lookups import with_file
from shelfmark.workspace import materialize

# File lists larger than this are never collected into a single row.
MAX_LIST_BYTES = 8 * 1024 * 1024
HASH_CHARS = 64


def compute_study_fingerprints(entries: DataFrame) -> DataFrame:
    """Compute the fingerprint of each study from a poll's file entries."""
    return _compute_fingerprints(
        entries, STUDY_KEY, _is_in_long_list(entries, STUDY_KEY)
    )


def audit_fingerprints(
    versions: DataFrame, version_files: DataFrame, files: DataFrame
) -> DataFrame:
    """Recompute each version's fingerprint and report ``ok``, ``mismatch`` or ``unverifiable``."""
    keys = ["study_version_id"]
    versioned_files = version_files.filter(~is_access_path("file_path"))
    recomputed = _compute_fingerprints(
        with_file(versioned_files, files), keys, _is_in_long_list(versioned_files, keys)
    )
    return (
        versions.selectExpr("id AS study_version_id", "aggregate_hash AS recorded_hash")
        .join(recomputed, keys, "left")
        .selectExpr(
            "study_version_id",
            "coalesce(versioned_files, 0) AS versioned_files",
            "if(versioned_files > 0, aggregate_hash, sha2('', 256)) AS recomputed_hash",
            "recorded_hash",
        )
        .selectExpr(
            "* EXCEPT (recorded_hash)",
            """CASE WHEN recomputed_hash IS NULL THEN 'unverifiable'
                    WHEN recomputed_hash = recorded_hash THEN 'ok'
                    ELSE 'mismatch' END AS status""",
        )
    )


def _is_in_long_list(paths: DataFrame, keys: Sequence[str]) -> Column | None:
    list_bytes = F.sum(octet_length("file_path") + HASH_CHARS)
    return build_large_group_filter(paths, keys, list_bytes > MAX_LIST_BYTES)


def _compute_fingerprints(
    files: DataFrame, keys: Sequence[str], is_large_group: Column | None
) -> DataFrame:
    """Fingerprint each group of ``files``, ignoring duplicates. A null hash gives a null result."""
    files = files.select(*keys, "file_path", "content_hash")
    if is_large_group is None:
        return _fingerprint_short_lists(files, keys)
    small_groups = files.filter(~is_large_group)
    large_groups = files.filter(is_large_group)
    return _fingerprint_short_lists(small_groups, keys).unionByName(
        _fingerprint_long_lists(large_groups, keys)
    )


def _fingerprint_short_lists(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each file list and compute its hash, count and conflict flag in one shuffle."""
    versioned_files = F.filter("files", lambda file: ~is_access_path(file.file_path))
    hash_inputs = transform(
        versioned_files, lambda file: concat(file.file_path, file.content_hash)
    )
    return (
        files.groupBy(*keys)
        .agg(expr("collect_set(struct(file_path, content_hash)) AS files"))
        .withColumn("texts", sort_array(hash_inputs))
        .selectExpr(
            *keys,
            """if(exists(texts, text -> text IS NULL), NULL, sha2(array_join(texts, ''), 256))
               AS aggregate_hash""",
            "bigint(size(texts)) AS versioned_files",
            "size(files) > size(array_distinct(files.file_path)) AS conflicting",
        )
    )


def _fingerprint_long_lists(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``_fingerprint_short_lists`` result with each list spread across partitions."""
    files = materialize(files.distinct())
    is_versioned = ~is_access_path("file_path")
    counts = files.groupBy(*keys).agg(
        count_if(is_versioned).alias("versioned_files"),
        bool_or(is_versioned & isnull("content_hash")).alias("incomplete"),
        expr("count(*) > count(DISTINCT file_path) AS conflicting"),
    )
    hash_input = when(is_versioned, concat("file_path", "content_hash"))
    return counts.join(
        sorted_text_digest(files, keys, hash_input), list(keys), "left"
    ).selectExpr(
        *keys,
        "if(incomplete, NULL, coalesce(digest, sha2('', 256))) AS aggregate_hash",
        "versioned_files",
        "conflicting",
    )
