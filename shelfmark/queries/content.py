"""Reports and jobs on the content store and the files table."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.distributed.joins import skew_join
from shelfmark.distributed.ordering import add_row_number
from shelfmark.operators import bodies, content
from shelfmark.operators.bodies import body_facts
from shelfmark.operators.listing import get_listed_hashes
from shelfmark.operators.lookups import with_file_by_hash, with_study, with_version
from shelfmark.plans.catalog_sync import CatalogTransaction, plan_fetches
from shelfmark.plans.download import download_to_table
from shelfmark.plans.maintenance import drop_unused_files
from shelfmark.queries.context import SETTINGS, get_latest_poll, trial_site
from shelfmark.queries.listing import NEWEST_ENTRIES_SQL
from shelfmark.schemas import ACCESS_LOG, FILES, VERSION_FILES
from shelfmark.sources.content import TableContent
from shelfmark.sources.shares import create_mirror_share
from shelfmark.sources.tables import TableFolder


def block_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Hash each stored file body in 4 MiB blocks, and return the block digests and content hash.

    For files too large for one row, see :func:`shelfmark.operators.bodies.hash_numbered_blocks`.
    """
    return bodies.block_digests(TableFolder(spark, folder).bodies)


BLOCK_DIGESTS_SQL = """
WITH numbered AS (
    SELECT *, unnest(range(greatest(1, (octet_length(body) + 4194303) // 4194304))) AS n
    FROM stored_bodies),
blocks AS (
    SELECT stored_path, n::INT AS block_no, octet_length(block) AS block_bytes,
           CASE WHEN block_bytes > 0 THEN sha256(block) END AS block_digest
    FROM (SELECT stored_path, n, body[n * 4194304 + 1:(n + 1) * 4194304] AS block FROM numbered)),
wholes AS (
    SELECT stored_path,
           sha256(unhex(coalesce(string_agg(block_digest, '' ORDER BY block_no), '')))
               AS content_hash
    FROM blocks GROUP BY stored_path)
SELECT * FROM blocks JOIN wholes USING (stored_path)
"""

BODY_HASHES_SQL = f"""
SELECT stored_path, content_hash AS actual_hash, sum(block_bytes)::BIGINT AS size_bytes
FROM ({BLOCK_DIGESTS_SQL}) GROUP BY ALL
"""


def verify_files(spark: SparkSession, folder: str) -> DataFrame:
    """Verify that each catalogued file exists in the store and matches its content hash."""
    tables = TableFolder(spark, folder)
    return content.verify_files(tables.files, body_facts(tables.bodies))


VERIFY_FILES_SQL = f"""
SELECT id AS file_id, content_hash, actual_hash, size_bytes,
       CASE WHEN actual_hash = content_hash THEN 'ok'
            WHEN actual_hash <> content_hash THEN 'mismatch' ELSE 'missing' END AS status
FROM catalog_files LEFT JOIN ({BODY_HASHES_SQL}) USING (stored_path)
"""


def fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the action (keep, adopt or fetch) and target path for each hash in the latest poll."""
    tables = TableFolder(spark, folder)
    entries = get_latest_poll(tables).files
    content_store = TableContent(tables.bodies)
    plan = plan_fetches(entries, tables.files, content_store, SETTINGS.download_dir)
    return plan.select("content_hash", "remote_path", "action", "target_path")


FETCH_PLAN_SQL = f"""
WITH hashed AS ({BODY_HASHES_SQL}),
listed AS (
    SELECT content_hash, arg_max(path_display, entry_seq) AS remote_path,
           '/importer/files/' || content_hash AS home
    FROM ({NEWEST_ENTRIES_SQL}) GROUP BY content_hash)
SELECT content_hash, remote_path,
       CASE WHEN kept.actual_hash = content_hash THEN 'keep'
            WHEN found.actual_hash = content_hash THEN 'adopt' ELSE 'fetch' END AS action,
       CASE WHEN kept.actual_hash = content_hash THEN f.stored_path ELSE home END AS target_path
FROM listed
LEFT JOIN catalog_files f USING (content_hash)
LEFT JOIN hashed kept ON kept.stored_path = f.stored_path
LEFT JOIN hashed found ON found.stored_path = home
"""


def download_files(spark: SparkSession, folder: str) -> DataFrame:
    """Populate an empty content store from a mirror of the share, verifying each file's hash."""
    tables = TableFolder(spark, folder)
    share = create_mirror_share(tables.bodies, SETTINGS.download_dir)
    return download_to_table(
        trial_site(tables), get_listed_hashes(get_latest_poll(tables).files), share
    )


DOWNLOAD_FILES_SQL = f"""
SELECT content_hash,
       CASE WHEN actual_hash = content_hash THEN 'stored'
            WHEN actual_hash <> content_hash THEN 'rejected' ELSE 'unreachable' END AS status,
       size_bytes
FROM (SELECT DISTINCT content_hash FROM ({NEWEST_ENTRIES_SQL}))
LEFT JOIN ({BODY_HASHES_SQL}) ON stored_path = '/importer/files/' || content_hash
"""


def upsert_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and repaired content into the files table, and report the action for each row."""
    tables = TableFolder(spark, folder)
    site = trial_site(tables, FILES, VERSION_FILES, ACCESS_LOG)
    txn = CatalogTransaction(site, get_latest_poll(tables))
    plan = txn.plan_downloads(TableContent(tables.bodies))
    txn.merge_files(plan)
    txn.commit()
    actions = plan.filter("action != 'keep'").selectExpr(
        "content_hash", "if(file_id IS NULL, 'inserted', 'replaced') AS action"
    )
    merged_files = site.state.read(FILES)
    return merged_files.join(actions, "content_hash", "left").selectExpr(
        "content_hash",
        "id AS file_id",
        "stored_path",
        "coalesce(action, 'unchanged') AS action",
    )


UPSERT_FILES_SQL = f"""
WITH plan AS ({FETCH_PLAN_SQL}),
arrivals AS (
    SELECT content_hash, row_number() OVER (ORDER BY min(entry_seq)) AS position
    FROM ({NEWEST_ENTRIES_SQL}) ANTI JOIN catalog_files USING (content_hash)
    GROUP BY content_hash),
used_ids AS (
    SELECT id FROM catalog_files
    UNION SELECT file_id FROM study_version_files UNION SELECT file_id FROM study_access)
SELECT content_hash, id AS file_id, coalesce(target_path, stored_path) AS stored_path,
       CASE WHEN plan.action <> 'keep' THEN 'replaced' ELSE 'unchanged' END AS action
FROM catalog_files LEFT JOIN plan USING (content_hash)
UNION ALL
SELECT content_hash, position + (SELECT coalesce(max(id), 0) FROM used_ids),
       '/importer/files/' || content_hash, 'inserted'
FROM arrivals
"""


def delete_unused_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delete unreferenced files from the catalogue, and report the reclaimable space."""
    tables = TableFolder(spark, folder)
    site = trial_site(tables, FILES, VERSION_FILES, ACCESS_LOG)
    deleted_files = drop_unused_files(site, tables.listing)
    return skew_join(
        deleted_files, body_facts(tables.bodies), "stored_path", "left"
    ).selectExpr(
        "content_hash",
        "id AS file_id",
        "stored_path",
        "coalesce(size_bytes, 0) AS freed_bytes",
    )


DELETE_UNUSED_FILES_SQL = """
SELECT content_hash, id AS file_id, stored_path, coalesce(octet_length(body), 0) AS freed_bytes
FROM catalog_files f LEFT JOIN stored_bodies USING (stored_path)
WHERE NOT EXISTS (FROM study_version_files v WHERE v.file_id = f.id)
  AND NOT EXISTS (FROM study_access a WHERE a.file_id = f.id)
  AND NOT EXISTS (FROM share_listing l WHERE l.content_hash = f.content_hash)
"""


def files_by_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the latest poll's hashes in order, keeping duplicates, with nulls where unmatched."""
    tables = TableFolder(spark, folder)
    file_entries = get_latest_poll(tables).entries.filter("entry_type = 'file'")
    requests = file_entries.select("entry_seq", "content_hash").distinct()
    numbered_requests = add_row_number(requests, ["entry_seq"], "request_no")
    return with_file_by_hash(numbered_requests, tables.files).select(
        "request_no", "entry_seq", "content_hash", "file_id", "stored_path"
    )


FILES_BY_HASHES_SQL = """
WITH requests AS (
    SELECT DISTINCT entry_seq, content_hash FROM share_listing
    WHERE entry_type = 'file' AND polled_at = (SELECT max(polled_at) FROM share_listing))
SELECT dense_rank() OVER (ORDER BY entry_seq) AS request_no,
       entry_seq, content_hash, id AS file_id, stored_path
FROM requests LEFT JOIN catalog_files USING (content_hash)
"""


def uncatalogued_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the downloaded file bodies that the catalogue doesn't reference."""
    tables = TableFolder(spark, folder)
    return content.uncatalogued_bodies(
        tables.bodies, tables.files, get_latest_poll(tables).entries
    )


UNCATALOGUED_BODIES_SQL = f"""
SELECT stored_path, size_bytes, actual_hash,
       CASE WHEN string_split(stored_path, '/')[-1] <> actual_hash THEN 'damaged'
            WHEN actual_hash IN (SELECT content_hash FROM catalog_files) THEN 'duplicate'
            WHEN actual_hash IN (
                SELECT content_hash FROM share_listing
                WHERE polled_at = (SELECT max(polled_at) FROM share_listing)) THEN 'wanted'
            ELSE 'orphan' END AS status
FROM ({BODY_HASHES_SQL}) ANTI JOIN catalog_files USING (stored_path)
"""


def storage_by_org(spark: SparkSession, folder: str) -> DataFrame:
    """Return each organisation's logical, deduplicated and exclusive bytes across all versions."""
    tables = TableFolder(spark, folder)
    org_files = with_version(
        tables.version_files, with_study(tables.versions, tables.studies)
    )
    sizes = content.get_file_sizes(tables.files, body_facts(tables.bodies))
    return content.storage_by_org(org_files, sizes)


SIZED_VERSION_FILES_SQL = """
SELECT vf.*, size_bytes
FROM study_version_files vf
LEFT JOIN catalog_files f ON f.id = vf.file_id
LEFT JOIN (SELECT stored_path, octet_length(body) AS size_bytes FROM stored_bodies)
    USING (stored_path)
"""

STORAGE_BY_ORG_SQL = f"""
WITH held AS (
    SELECT org_name, file_id, count(*) AS copies, coalesce(max(size_bytes), 0) AS size,
           count(*) OVER (PARTITION BY file_id) AS holders
    FROM ({SIZED_VERSION_FILES_SQL})
    JOIN study_versions v ON v.id = study_version_id JOIN studies s ON s.id = v.study_id
    GROUP BY org_name, file_id)
SELECT org_name, sum(copies)::BIGINT AS file_rows, sum(copies * size)::BIGINT AS logical_bytes,
       count(*) AS distinct_files, sum(size)::BIGINT AS stored_bytes,
       coalesce(sum(size) FILTER (holders = 1), 0)::BIGINT AS exclusive_bytes
FROM held GROUP BY org_name
"""
