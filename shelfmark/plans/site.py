"""A deployment: its state tables, status site and settings."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from shelfmark.filesystem import qualify_path
from shelfmark.functions.paths import path_below, scattered_path
from shelfmark.plans.tools import StudyTools
from shelfmark.schemas import (
    BODIES,
    BODY_FACTS,
    CATALOG_TABLES,
    IMPORT_LOG,
    VALIDATION_LOG,
    Table,
)
from shelfmark.settings import Settings
from shelfmark.sources.content import ContentStore, TableContent
from shelfmark.sources.file_store import FileStore
from shelfmark.sources.portal_database import PortalDatabase
from shelfmark.sources.status_site import StatusSite
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import TableFolder, Tables, empty_table
from shelfmark.workspace import run_in_parallel

STATE_TABLES = (*CATALOG_TABLES, VALIDATION_LOG, IMPORT_LOG)


class Site:
    """All persistent job state, under one root folder on shared storage.

    If ``tools`` is set, jobs run the validator and importer directly. Otherwise, they use the
    results written externally to the ``version_outcomes`` table. If ``portal`` is set, each refresh
    reads the users and grants from that database and writes its changes back.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = Settings(),
        tools: StudyTools | None = None,
        portal: PortalDatabase | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.settings = settings
        self.tools = tools
        self.portal = portal
        self.state = TableStore(spark, f"{self.root}/state")
        self.status = StatusSite(spark, f"{self.root}/dashboard")
        self.publications = TableStore(spark, f"{self.root}/publications")

    def content(self) -> ContentStore:
        """Return the store of downloaded file bodies, with the metadata recorded at download."""
        snapshot = self.state.snapshot()
        if not snapshot.has(BODIES):
            return self.file_store(snapshot)
        return TableContent(
            snapshot.bodies,
            snapshot.read(BODY_FACTS) if snapshot.has(BODY_FACTS) else None,
        )

    def file_store(self, state: Tables) -> FileStore:
        """Return the file-backed content store, using the file metadata in ``state``."""
        root = self.settings.store_root
        layout = partial(path_below, folder="")
        if root is None:
            root = self.settings.download_dir
            layout = partial(path_below, folder=root)
        layout = scattered_path if self.settings.scatter_store else layout
        return FileStore(root, layout, state.read(BODY_FACTS), state.files)

    def create_missing_tables(self, tables: Iterable[Table] = STATE_TABLES) -> None:
        """Create each missing table as an empty table with its declared schema."""
        with self.state.begin() as txn:
            tasks = [
                partial(txn.replace, table, empty_table(self.spark, table))
                for table in tables
                if not txn.has(table)
            ]
            run_in_parallel(self.spark, *tasks)

    def adopt(self, source: TableFolder, tables: Iterable[Table]) -> None:
        """Register missing tables from an export in place. The source files are never modified."""
        with self.state.begin() as txn:
            for table in tables:
                if not txn.has(table):
                    txn.set_folders(
                        table, [qualify_path(self.spark, source.path(table))]
                    )

    def dump(self, target: TableFolder, tables: Iterable[Table]) -> None:
        """Export tables from a single snapshot. They must not already exist in ``target``."""
        snapshot = self.state.snapshot()
        tasks = [
            partial(snapshot.read(table).write.parquet, target.path(table))
            for table in tables
        ]
        run_in_parallel(self.spark, *tasks)
