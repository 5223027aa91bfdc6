"""Download file bodies into a table-backed content store, deduplicated by content hash.

Each body is hashed before it is stored, and quarantined if the hash doesn't match. Its metadata is
recorded so that later jobs can identify it without reading it. For a store of plain files, see
:mod:`shelfmark.plans.repair`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.paths import content_addressed_path
from shelfmark.operators.bodies import body_facts
from shelfmark.plans.maintenance import rescan_bodies
from shelfmark.plans.site import Site
from shelfmark.schemas import BODIES, BODY_FACTS, REJECTED_BODIES, Table
from shelfmark.sources.shares import Share
from shelfmark.sources.store import Transaction
from shelfmark.workspace import materialize

# By default, Parquet buffers at least 100 rows before checking the page size, and keeps a
# dictionary and min/max statistics for every column. Neither suits multi-megabyte values.
BODY_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary#body": "false",
    "parquet.column.statistics.enabled#body": "false",
}

_STATUS_SQL = """CASE WHEN actual_hash = content_hash THEN 'stored'
                  WHEN actual_hash IS NOT NULL THEN 'rejected' END AS status"""


def download_to_table(site: Site, hashes: DataFrame, share: Share) -> DataFrame:
    """Download each (``content_hash``, ``remote_path``) with no valid body in the site's table.

    Returns each hash with its ``size_bytes`` and a ``status`` of ``stored``, ``rejected`` or
    ``unreachable``.

    Each batch of responses is committed separately, so a crash loses at most one batch. A corrupt
    body is deleted in the same commit that adds its valid replacement, and kept if there is none.
    """
    state = site.state.snapshot()
    if state.has(BODIES) and not state.has(BODY_FACTS):
        rescan_bodies(site, site.content())
    requested = _compare_with_store(site, hashes)
    corrupt = requested.filter("stored_body = 'damaged'").select("stored_path")
    if not state.has(BODIES) or corrupt.isEmpty():
        corrupt = None
    batches = share(requested.filter("stored_body != 'sound'").select(*hashes.columns))
    return _build_download_report(
        requested, [_write_bodies_by_status(site, batch, corrupt) for batch in batches]
    )


def _compare_with_store(site: Site, hashes: DataFrame) -> DataFrame:
    """Add a ``stored_body`` status to each hash: ``sound``, ``damaged`` or ``absent``."""
    with_paths = hashes.withColumn(
        "stored_path",
        content_addressed_path("content_hash", site.settings.download_dir),
    )
    compared = with_paths.join(
        site.state.read(BODY_FACTS), "stored_path", "left"
    ).selectExpr(
        *with_paths.columns,
        "size_bytes",
        "modified_micros",
        """CASE WHEN actual_hash IS NULL THEN 'absent'
                WHEN actual_hash = content_hash THEN 'sound'
                ELSE 'damaged' END AS stored_body""",
    )
    return materialize(compared)


def _delete_paths(txn: Transaction, table: Table, paths: DataFrame) -> None:
    """Delete the rows matching ``paths``, rewriting only the table folders that contain them."""
    for folder in txn.folders(table):
        df = txn.store.load(table, [folder])
        if not df.join(paths, "stored_path", "left_semi").isEmpty():
            txn.set_folders(
                table, [other for other in txn.folders(table) if other != folder]
            )
            txn.append(table, df.join(paths, "stored_path", "left_anti"))


def _write_bodies_by_status(
    site: Site, responses: DataFrame, corrupt: DataFrame | None
) -> DataFrame:
    """Write bodies once, partitioned by status, and commit the partitions to their tables.

    Metadata is written as extra columns alongside the bodies, which avoids a second pass. Valid
    bodies replace those at the ``corrupt`` paths.
    """
    with_paths = responses.withColumn(
        "stored_path",
        content_addressed_path("content_hash", site.settings.download_dir),
    )
    classified = body_facts(with_paths, "content_hash", "body").selectExpr(
        "*", _STATUS_SQL
    )
    root = site.state.folder
    with site.state.begin() as txn:
        folder = txn.new_folder(BODIES)
        writer = classified.write.options(**BODY_WRITE_OPTIONS)
        writer.partitionBy("status").parquet(root.resolve(folder))
        written = site.spark.read.schema(classified.schema).parquet(
            root.resolve(folder)
        )
        if corrupt is not None:
            valid = written.filter("status = 'stored'")
            replaced_paths = materialize(
                corrupt.join(valid, "stored_path", "left_semi")
            )
            for table in (BODIES, BODY_FACTS):
                _delete_paths(txn, table, replaced_paths)
        status_by_table = {
            BODIES: "stored",
            BODY_FACTS: "stored",
            REJECTED_BODIES: "rejected",
        }
        for table, status in status_by_table.items():
            if root.exists(partition_dir := f"{folder}/status={status}"):
                txn.set_folders(table, [*txn.folders(table), partition_dir])
    return written


def _build_download_report(requested: DataFrame, batches: list[DataFrame]) -> DataFrame:
    """Return each hash's download status and size, falling back to the stored metadata."""
    outcomes = requested.selectExpr(
        "content_hash",
        "if(stored_body = 'sound', struct('stored' AS status, size_bytes), NULL) AS outcome",
        "false AS answered",
    )
    for batch in batches:
        batch_outcomes = batch.selectExpr(
            "content_hash", "struct(status, size_bytes)", "true"
        )
        outcomes = outcomes.union(batch_outcomes)
    latest = outcomes.groupBy("content_hash").agg(
        expr("max_by(outcome.status, answered) AS status"),
        expr("max_by(outcome.size_bytes, answered) AS size_bytes"),
    )
    return latest.fillna({"status": "unreachable"})
