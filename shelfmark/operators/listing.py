"""Transform raw share listings into cleaned files, rejected entries, diffs and size reports.

A *poll* is one full recursive listing; all its entries share a ``polled_at``. Pages can be
delivered twice, so every operator here gives the same result when entries are duplicated.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    isnull,
    lit,
    percentile_approx,
    regexp_extract,
    timestamp_micros,
    when,
    xxhash64,
)

from shelfmark.distributed.joins import prefilter, skew_join
from shelfmark.distributed.ordering import add_row_number
from shelfmark.functions.labels import change_type
from shelfmark.functions.paths import is_share_path, parse_share_path
from shelfmark.workspace import materialize

STUDY_KEY = ["org_name", "study_name"]
FILE_KEY = [*STUDY_KEY, "file_path"]

# 2^15 registers give a standard error of about 0.6% in 16 KB per sketch.
SKETCH_BITS = 15
QUANTILE_ACCURACY = 2000


def get_latest_poll_time(listing: DataFrame) -> int:
    """Return the latest poll time in epoch microseconds, or 0 if there are no polls."""
    return listing.selectExpr("unix_micros(max(polled_at))").first()[0] or 0


def filter_by_poll_time(listing: DataFrame, micros: int) -> DataFrame:
    """Filter to the poll at the given time in epoch microseconds. The scan skips other polls."""
    return listing.filter(col("polled_at") == timestamp_micros(lit(micros)))


def filter_allowed_orgs(
    listing: DataFrame, allowed_orgs: Collection[str] | None
) -> DataFrame:
    """Keep entries under the allowed top-level folders, or all if ``allowed_orgs`` is ``None``."""
    if allowed_orgs is None:
        return listing
    return listing.filter(
        regexp_extract("path_display", r"\A/([^/]+)", 1).isin(*allowed_orgs)
    )


def parse_file_entries(listing: DataFrame) -> DataFrame:
    """Keep file entries with a hash and a well-formed path, and parse the path into columns."""
    files = listing.filter("entry_type = 'file' AND content_hash IS NOT NULL")
    return files.filter(is_share_path("path_display")).withColumns(
        parse_share_path("path_display")
    )


def listed_files(entries: DataFrame) -> DataFrame:
    """Deduplicate a poll's file entries by org, study, path and hash, keeping the latest."""
    return entries.groupBy(*FILE_KEY, "content_hash").agg(
        expr("max(entry_seq) AS entry_seq"),
        expr("max_by(server_modified, entry_seq) AS server_modified"),
        expr("max_by(size_bytes, entry_seq) AS size_bytes"),
    )


def get_listed_studies(entries: DataFrame) -> DataFrame:
    """Return the distinct studies in the file entries."""
    return entries.select(*STUDY_KEY).distinct()


def get_listed_hashes(entries: DataFrame) -> DataFrame:
    """Return one row per content hash, with its last listed path as ``remote_path``."""
    last_path = expr("max_by(path_display, entry_seq) AS remote_path")
    return entries.groupBy("content_hash").agg(last_path)


def find_rejected_entries(listing: DataFrame) -> DataFrame:
    """Return file entries rejected as ``bad_path``, ``no_hash`` or ``path_conflict``.

    A conflict is a path that one poll lists with two hashes, because it changed during the poll.
    """
    candidates = materialize(_find_reject_candidates(listing))
    entries = parse_file_entries(candidates)
    path_key = ["polled_at", *FILE_KEY]
    conflict_keys = (
        entries.groupBy(*path_key)
        .agg(expr("min(content_hash) != max(content_hash) AS contested"))
        .filter("contested")
    )
    columns = ["entry_seq", "polled_at", "path_display"]
    conflicts = skew_join(entries, conflict_keys, path_key).selectExpr(
        *columns, "'path_conflict' AS reason"
    )
    malformed = candidates.filter("reason IS NOT NULL").select(*columns, "reason")
    return malformed.unionByName(conflicts).distinct()


def _find_reject_candidates(listing: DataFrame) -> DataFrame:
    """Return file entries that are malformed (with a ``reason``) or have a duplicate path.

    Nearly all entries are neither, and are filtered out by shuffling only a hash of their path.
    """
    reason = when(~is_share_path("path_display"), "bad_path")
    files = listing.filter("entry_type = 'file'").select(
        "entry_seq",
        "polled_at",
        "entry_type",
        "path_display",
        "content_hash",
        reason.when(isnull("content_hash"), "no_hash").alias("reason"),
        # Treat "/org/study" and "/org/study/" as the same path.
        expr("xxhash64(polled_at, trim(TRAILING '/' FROM path_display)) AS path_hash"),
    )
    candidate_paths = (
        files.groupBy("path_hash")
        .agg(expr("count(reason) > 0 OR min(entry_seq) != max(entry_seq) AS suspect"))
        .filter("suspect")
    )
    return prefilter(files, candidate_paths, "path_hash").drop("path_hash")


def diff_polls(listing: DataFrame) -> DataFrame:
    """Return the paths ``added``, ``removed`` or ``changed`` between consecutive polls.

    Each entry is emitted as the new side of its own poll and the old side of the next, so a single
    aggregation compares all polls.
    """
    polls = add_row_number(
        listing.select("polled_at").distinct(), ["polled_at"], "poll_no"
    )
    files = listing.filter("entry_type = 'file' AND content_hash IS NOT NULL")
    stacked = (
        skew_join(files, polls, "polled_at")
        .selectExpr(
            "path_display",
            "content_hash",
            "entry_seq",
            "stack(2, poll_no, true, poll_no + 1, false) AS (poll_no, is_new)",
        )
        .filter(col("poll_no").between(2, polls.count()))
    )
    changes = (
        stacked.groupBy("path_display", "poll_no")
        .agg(
            expr(
                "max_by(content_hash, entry_seq) FILTER (WHERE NOT is_new) AS old_hash"
            ),
            expr("max_by(content_hash, entry_seq) FILTER (WHERE is_new) AS new_hash"),
        )
        .filter("old_hash IS DISTINCT FROM new_hash")
    )
    return skew_join(changes, polls, "poll_no").select(
        "polled_at",
        "path_display",
        change_type("old_hash", "new_hash"),
        "old_hash",
        "new_hash",
    )


def duplicate_content(entries: DataFrame) -> DataFrame:
    """Return hashes listed at multiple paths in a poll, with the bytes saved by deduplication."""
    per_study = entries.groupBy("content_hash", *STUDY_KEY).agg(
        expr("count(DISTINCT file_path) AS paths"),
        expr("min(path_display) AS first_path"),
        expr("max(size_bytes) AS size_bytes"),
    )
    return (
        per_study.groupBy("content_hash")
        .agg(
            expr("sum(paths) AS path_count"),
            expr("count(*) AS study_count"),
            expr("min(first_path) AS first_path"),
            expr("max(size_bytes) AS size_bytes"),
        )
        .filter("path_count > 1")
        .selectExpr("*", "size_bytes * (path_count - 1) AS bytes_saved")
    )


def estimate_distinct_content(listing: DataFrame) -> DataFrame:
    """Estimate distinct hash and path counts per organisation, plus a total row with a null name.

    The total merges the per-organisation HyperLogLog sketches instead of rescanning the input.
    """
    sketches = (
        parse_file_entries(listing)
        .groupBy("org_name")
        .agg(
            expr("count(*) AS entry_rows"),
            hll_sketch_agg(xxhash64("content_hash"), SKETCH_BITS).alias("hashes"),
            hll_sketch_agg(xxhash64("path_display"), SKETCH_BITS).alias("paths"),
        )
    )
    agg_exprs = [
        expr("coalesce(sum(entry_rows), 0) AS entry_rows"),
        expr("hll_sketch_estimate(hll_union_agg(hashes, true)) AS distinct_hashes"),
        expr("hll_sketch_estimate(hll_union_agg(paths, true)) AS distinct_paths"),
    ]
    per_org = sketches.groupBy("org_name").agg(*agg_exprs)
    return per_org.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def estimate_size_quantiles(files: DataFrame) -> DataFrame:
    """Compute the count, max and approximate quantiles of non-null file sizes per organisation."""
    quantiles = percentile_approx("size_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        files.filter("size_bytes IS NOT NULL")
        .groupBy("org_name")
        .agg(
            expr("count(*) AS file_count"),
            expr("max(size_bytes) AS max_bytes"),
            quantiles.alias("q"),
        )
        .selectExpr(
            "* EXCEPT (q)",
            "q[0] AS p50_bytes",
            "q[1] AS p90_bytes",
            "q[2] AS p99_bytes",
        )
    )
