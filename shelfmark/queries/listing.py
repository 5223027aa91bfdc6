"""Reports that depend only on the share listing."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import listing
from shelfmark.queries.context import get_latest_poll, trial_site
from shelfmark.schemas import REJECTED_ENTRIES
from shelfmark.sources.tables import TableFolder

FILE_ENTRIES_SQL = """
SELECT *,
       split_part(path_display, '/', 2) AS org_name,
       split_part(path_display, '/', 3) AS study_name,
       regexp_replace(path_display, '^/[^/]*/[^/]*/?', '') AS file_path
FROM share_listing
WHERE entry_type = 'file' AND content_hash IS NOT NULL
  AND starts_with(path_display, '/') AND org_name <> '' AND study_name <> ''
"""

NEWEST_ENTRIES_SQL = f"""
SELECT * FROM ({FILE_ENTRIES_SQL}) WHERE polled_at = (SELECT max(polled_at) FROM share_listing)
"""

LISTED_FILES_SQL = f"""
SELECT org_name, study_name, file_path, content_hash, entry_seq, server_modified, size_bytes
FROM ({NEWEST_ENTRIES_SQL})
QUALIFY row_number() OVER (
    PARTITION BY org_name, study_name, file_path, content_hash ORDER BY entry_seq DESC) = 1
"""


def listing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid file entries from all polls, each with its rejection reason."""
    tables = TableFolder(spark, folder)
    with trial_site(tables).state.begin() as txn:
        return txn.replace(
            REJECTED_ENTRIES, listing.find_rejected_entries(tables.listing)
        )


LISTING_REJECTS_SQL = f"""
WITH usable AS ({FILE_ENTRIES_SQL}),
contested AS (
    SELECT a.entry_seq
    FROM usable a JOIN usable b USING (polled_at, org_name, study_name, file_path)
    WHERE a.content_hash <> b.content_hash)
SELECT DISTINCT entry_seq, polled_at, path_display,
       CASE WHEN NOT regexp_matches(path_display, '^/[^/]+/[^/]+') THEN 'bad_path'
            WHEN content_hash IS NULL THEN 'no_hash'
            WHEN entry_seq IN (FROM contested) THEN 'path_conflict' END AS reason
FROM share_listing
WHERE entry_type = 'file' AND reason IS NOT NULL
"""


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff consecutive listing snapshots into a change feed of added, removed and changed paths."""
    return listing.diff_polls(TableFolder(spark, folder).listing)


LISTING_CHANGES_SQL = """
WITH polls AS (
    SELECT polled_at, lag(polled_at) OVER (ORDER BY polled_at) AS earlier
    FROM (SELECT DISTINCT polled_at FROM share_listing)
    QUALIFY earlier IS NOT NULL),
hashes AS (
    SELECT polled_at AS seen, path_display, arg_max(content_hash, entry_seq) AS content_hash
    FROM share_listing WHERE entry_type = 'file' AND content_hash IS NOT NULL GROUP BY ALL),
old_side AS (
    SELECT polled_at, path_display, content_hash AS old_hash
    FROM polls JOIN hashes ON seen = earlier),
new_side AS (
    SELECT polled_at, path_display, content_hash AS new_hash
    FROM polls JOIN hashes ON seen = polled_at)
SELECT polled_at, path_display,
       CASE WHEN old_hash IS NULL THEN 'added'
            WHEN new_hash IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_hash, new_hash
FROM old_side FULL JOIN new_side USING (polled_at, path_display)
WHERE old_hash IS DISTINCT FROM new_hash
"""


def duplicate_content(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate content in the latest poll and the bytes saved by deduplication."""
    return listing.duplicate_content(get_latest_poll(TableFolder(spark, folder)).files)


DUPLICATE_CONTENT_SQL = f"""
SELECT content_hash,
       count(DISTINCT (org_name, study_name, file_path)) AS path_count,
       count(DISTINCT (org_name, study_name)) AS study_count,
       min(path_display) AS first_path,
       max(size_bytes) AS size_bytes,
       max(size_bytes) * (path_count - 1) AS bytes_saved
FROM ({NEWEST_ENTRIES_SQL})
GROUP BY content_hash HAVING path_count >= 2
"""


def approx_org_content(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct content and path counts per organisation for capacity planning."""
    return listing.estimate_distinct_content(TableFolder(spark, folder).listing)


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each organisation's median, 90th and 99th percentile file size on the share."""
    poll = get_latest_poll(TableFolder(spark, folder))
    return listing.estimate_size_quantiles(listing.listed_files(poll.files))
