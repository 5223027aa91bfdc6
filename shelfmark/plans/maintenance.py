"""Site maintenance jobs, to be run periodically between cycles."""

from pyspark.sql import DataFrame

from shelfmark.distributed.ordering import global_sort
from shelfmark.operators.content import find_unused_files
from shelfmark.operators.integrity import find_new_row_violations
from shelfmark.operators.loading import get_load_updates
from shelfmark.operators.versions import get_active_versions
from shelfmark.plans.site import Site
from shelfmark.schemas import (
    BODY_FACTS,
    CATALOG_TABLES,
    FILES,
    VERSIONS,
    VIOLATIONS,
    get_declared_tables,
)
from shelfmark.sources.content import ContentStore
from shelfmark.workspace import materialize


def rescan_bodies(site: Site, content_store: ContentStore) -> DataFrame:
    """Rehash every stored body and record its metadata, so the next download repairs corruption.

    A regular refresh already detects corruption that changes a file's size or modification time.
    """
    with site.state.begin() as txn:
        return txn.replace(BODY_FACTS, content_store.fresh_facts())


def compact(site: Site) -> list[str]:
    """Compact the tables that span multiple folders and return their names.

    Keyed tables are range-partitioned by key, so that later updates touch few files. Tables with a
    ``body`` column are skipped: their folders are large and never scanned in full.
    """
    with site.state.begin() as txn:
        tables = [
            table
            for table in get_declared_tables()
            if len(txn.folders(table)) > 1 and "body" not in table.columns
        ]
        for table in tables:
            df = txn.read(table)
            txn.replace(table, global_sort(df, table.key) if table.key else df)
    return [table.name for table in tables]


def check_catalog(site: Site) -> DataFrame:
    """Write and return all constraint violations. A sync only checks the rows that it adds."""
    with site.state.begin() as txn:
        violations = find_new_row_violations(txn.read_all(*CATALOG_TABLES), earlier={})
        return txn.replace(VIOLATIONS, violations)


def drop_unused_files(site: Site, listing: DataFrame) -> DataFrame:
    """Delete and return the file rows that no version, access log entry or poll references.

    The stored bodies are not deleted.
    """
    with site.state.begin() as txn:
        used_ids = txn.version_files.select("file_id").union(
            txn.access_log.select("file_id")
        )
        unused = materialize(find_unused_files(txn.files, used_ids, listing))
        if not unused.isEmpty():
            txn.replace(
                FILES, txn.files.join(unused, ["content_hash", "id"], "left_anti")
            )
    return unused


def unload_superseded_versions(site: Site) -> DataFrame:
    """Clear the loaded flag on all but the latest loaded version of each study.

    The portal holds one version per study, and grants already use the latest loaded one. Returns
    the updated version rows.
    """
    with site.state.begin() as txn:
        ambiguous = get_active_versions(txn.versions).filter("version_count > 1")
        return txn.upsert(VERSIONS, get_load_updates(txn.versions, ambiguous))
