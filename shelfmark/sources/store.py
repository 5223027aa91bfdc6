"""Table store with atomic multi-table commits.

A table is a list of folders written by Spark, or individual files in them, read as their union. A
commit is a small numbered manifest of those lists. Readers use the highest-numbered commit, so
partial writes are never visible. A store supports one writer at a time; a concurrent writer fails
on commit.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from copy import deepcopy
from functools import lru_cache
from itertools import groupby
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession

from shelfmark.distributed.joins import prefilter, skew_join
from shelfmark.distributed.ordering import global_sort
from shelfmark.distributed.sizes import is_small
from shelfmark.errors import CommitConflictError
from shelfmark.filesystem import Folder, url_path
from shelfmark.schemas import Table
from shelfmark.sources.tables import Tables, empty_table
from shelfmark.workspace import (
    NO_SUCCESS_MARKER,
    choose_compression_codec,
    count_parquet_rows,
    with_shuffle_cleanup,
    materialize,
)

log = logging.getLogger(__name__)


class TableStore:
    """A folder of tables, with a commit log that tracks which subfolders belong to each table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._last_seen = 0
        # Data folders are immutable, so cache the DataFrames to avoid repeated file listings.
        self._open = lru_cache(maxsize=256)(self._open_folders)

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest commit, or an empty one if there are no commits."""
        number = self._newest_commit()
        if number == 0:
            return Snapshot(self, 0, tables={}, marks={})
        return Snapshot(
            self, number, **json.loads(self.folder.read_text(_get_commit_path(number)))
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest commit. Use ``snapshot`` for consistent multi-table reads."""
        return self.snapshot().read(table)

    def begin(self) -> "Transaction":
        return Transaction(self.snapshot())

    def load(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, whether or not they are committed."""
        return self._open(table, tuple(folders))

    def _open_folders(self, table: Table, folders: tuple[str, ...]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table)
        paths = [self.folder.resolve(folder) for folder in folders]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _newest_commit(self) -> int:
        """Find the latest commit by exponential search. Gapless numbering avoids a file listing."""
        number, stride = self._last_seen, 1
        while stride:
            if self.folder.exists(_get_commit_path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        self._last_seen = number
        return number


class Snapshot(Tables):
    """All tables as of one commit. A table that was never written reads as empty.

    ``marks`` holds small metadata values committed with the tables, such as the last poll applied.
    """

    def __init__(self, store: TableStore, number: int, tables: dict, marks: dict):
        self.spark = store.spark
        self.store = store
        self.number = number
        self.tables = tables
        self.marks = marks

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def folders(self, table: Table) -> list[str]:
        """Return the table's data folders, whose contents are immutable."""
        return self.tables.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        return self.store.load(table, self.folders(table))


class Transaction(Snapshot):
    """Pending changes on top of ``base``. Reads its own writes; others see them after ``commit``.

    As a context manager it commits unless the block raises. Different tables may be written from
    different threads. Each write returns the written rows, read back from storage.
    """

    def __init__(self, base: Snapshot):
        super().__init__(
            base.store, base.number + 1, deepcopy(base.tables), deepcopy(base.marks)
        )
        self.base = base

    def __enter__(self) -> "Transaction":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``."""
        self.set_folders(table, [self._write(table, df)])
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to a Parquet table. If the table has a key, all key values must be new."""
        folder = self._write(table, df)
        new_folders = (
            [folder] if count_parquet_rows(self.store.load(table, [folder])) else []
        )
        self.set_folders(table, self.folders(table) + new_folders)
        return self.store.load(table, new_folders)

    def upsert(
        self, table: Table, df: DataFrame, replacing: Column | None = None
    ) -> DataFrame:
        """Append ``df`` and ``delete`` existing rows with the same key.

        ``replacing`` is an optional predicate for rows whose key may already exist. If no rows
        match it, no files are rewritten.
        """
        existing_folders = self.folders(table)
        written_df = self.append(table, df)
        new_folders = self.folders(table)[len(existing_folders) :]
        if (
            existing_folders
            and new_folders
            and (replacing is None or not written_df.filter(replacing).isEmpty())
        ):
            self.set_folders(table, existing_folders)
            self.delete(table, written_df)
            self.set_folders(table, self.folders(table) + new_folders)
        return written_df

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete rows matching ``keys``, rewriting only the affected files.

        The remaining rows of those files are range-partitioned by key. Changes cluster around the
        latest ids, so they touch few files however large the table grows.
        """
        if not table.key:
            raise ValueError(f"The table {table.name} has no key to delete by.")
        key_expr = f"struct({', '.join(table.key)}) AS _key"
        current_df = self.read(table)
        delete_keys = keys.selectExpr(key_expr).distinct()
        affected_files = all_files = set(map(url_path, current_df.inputFiles()))
        if len(all_files) > 1:
            delete_keys = materialize(delete_keys)
            candidates = prefilter(
                current_df.selectExpr(key_expr, "_metadata.file_path"),
                delete_keys,
                "_key",
            )
            matched_paths = (
                skew_join(candidates, delete_keys, "_key", "left_semi")
                .select("file_path")
                .distinct()
            )
            affected_files = {
                url_path(url) for (url,) in matched_paths.collect()
            }  # At most one row per file.
        if affected_files:
            affected_df = self.store.load(table, sorted(affected_files)).selectExpr(
                "*", key_expr
            )
            remaining_df = skew_join(affected_df, delete_keys, "_key", "left_anti")
            unaffected_paths = self._without(
                self.folders(table), all_files, affected_files
            )
            self.set_folders(
                table,
                [
                    *unaffected_paths,
                    self._write(table, global_sort(remaining_df, table.key)),
                ],
            )

    def set_folders(self, table: Table, folders: Sequence[str]) -> None:
        """Point the table at ``folders``, which must be fully written and immutable."""
        self.tables[table.name] = list(folders)

    def new_folder(self, table: Table) -> str:
        """Generate a unique folder path, relative to the store root."""
        return f"{table.name}/{self.number:08d}-{uuid.uuid4().hex}"

    def changed(self, table: Table) -> bool:
        """Return whether this transaction has replaced the table or written rows to it."""
        return self.folders(table) != self.base.folders(table)

    def commit(self) -> Snapshot:
        """Commit all changes atomically and return the resulting snapshot. No-op without changes.

        Raises:
            CommitConflictError: Another job has committed since this transaction began.
        """
        if (self.tables, self.marks) == (self.base.tables, self.base.marks):
            return self.base
        state = {"tables": self.tables, "marks": self.marks}
        manifest = json.dumps(state, indent=1, sort_keys=True)
        if not self.store.folder.create_text(_get_commit_path(self.number), manifest):
            raise CommitConflictError(
                f"Another job has made commit {self.number} first."
            )
        log.info("Commit %d of %s", self.number, self.store.folder.root)
        return Snapshot(self.store, self.number, **deepcopy(state))

    def _without(
        self, folders: list[str], all_files: set[str], removed_files: set[str]
    ) -> list[str]:
        """Return paths for the remaining files: the folder if it is intact, otherwise each file."""
        root, paths = self.store.folder, []
        folders_by_path = {root.resolve(folder): folder for folder in folders}
        affected_folders = set(map(dirname, removed_files))
        for parent, folder_files in groupby(sorted(all_files - removed_files), dirname):
            if parent in folders_by_path and parent not in affected_folders:
                paths.append(folders_by_path[parent])
            else:
                paths += [file.removeprefix(f"{root.root}/") for file in folder_files]
        return paths

    def _write(self, table: Table, df: DataFrame) -> str:
        """Write ``df`` to a new folder using the table's schema, and return the relative path."""
        folder = self.new_folder(table)
        df = df.to(table.schema)
        if not is_small(df):
            df = with_shuffle_cleanup(df)
        writer = df.write.options(**NO_SUCCESS_MARKER)
        writer.parquet(
            self.store.folder.resolve(folder), compression=choose_compression_codec(df)
        )
        return folder


def _get_commit_path(number: int) -> str:
    return f"commits/{number:08d}.json"
