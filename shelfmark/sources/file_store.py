"""Content store backed by plain files, used for live shares.

Files can be any size, a job opens only the files it needs, and staged versions link directly to
them. New files are named by content hash, but the catalogue may reference any path in the store.

Writes never discard data. A download is hashed first, and atomically replaces the stored file only
if its hash matches. Rejected downloads and replaced files are kept in quarantine.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit

from shelfmark.distributed.joins import lookup_join
from shelfmark.distributed.tasks import (
    map_partitions,
    map_rows,
    spread,
    repartition_sorted_ranges,
)
from shelfmark.functions.hashing import BLOCK_BYTES
from shelfmark.functions.paths import path_below
from shelfmark.operators.access import access_lists
from shelfmark.operators.bodies import aggregate_text_chunks
from shelfmark.operators.content import materialize_sound, classify_hashed_files
from shelfmark.sources.content import ContentStore
from shelfmark.sources.file_hashes import hash_stored_files
from shelfmark.sources.folders import (
    file_blocks,
    inside,
    modified_micros,
    mounted_path,
    neighbourhood,
    open_root,
    write_whole,
)
from shelfmark.sources.paged_share import PagedShare
from shelfmark.sources.shares import Share
from shelfmark.sources.text_pieces import (
    PLACEHOLDER_LINE,
    FileDigest,
    digest,
    iter_line_chunks,
)
from shelfmark.sources.transfers import TRANSIENT_ERRORS
from shelfmark.workspace import materialize, settle

# Subfolder for incomplete downloads, rejected downloads and replaced files.
QUARANTINE = "quarantine"

# After this many consecutive failed transfers, a task assumes the share is down. Its remaining
# requests are deferred to the next sync, instead of each exhausting its retries.
MAX_CONSECUTIVE_FAILURES = 5

# Source of file contents: a folder path, a hosted share client, or a function yielding DataFrames.
FileSource = str | PagedShare | Share

_FILE_CHUNK_SCHEMA = """stored_path string, size_bytes bigint, modified_micros bigint, actual_hash string,
            piece_no bigint, piece binary"""


class FileStore(ContentStore):
    """Content store for the files under ``root``.

    Attributes:
        layout: Maps a stored path to a file path relative to ``root``, or null if outside it.
        recorded: File metadata recorded when each file was last read.
        catalogue: The files table, which defines the expected content of each file.
    """

    def __init__(
        self,
        root: str,
        layout: Callable[[str], Column],
        recorded: DataFrame,
        catalogue: DataFrame,
    ):
        self.root = root
        self.layout = layout
        self.recorded = recorded
        self.catalogue = catalogue

    def examine(
        self, paths: DataFrame, cached_metadata: DataFrame | None = None
    ) -> DataFrame:
        """Compute metadata for each ``stored_path``. Missing files have a null ``actual_hash``.

        Files whose size and modification time match ``cached_metadata`` are skipped and produce
        no row. Callers should materialize the result.
        """
        files, base = open_root(self.root)

        def inspect_file(row):
            path = row["file"] and inside(base, row["file"])
            if not path or not (info := files.get_file_info(path)).is_file:
                yield {"stored_path": row["stored_path"]}
            elif (info.size, modified_micros(info)) != (
                row["size_bytes"],
                row["modified_micros"],
            ):
                with files.open_input_file(path) as stream:
                    file_digest = digest(stream)
                yield from _read_file_chunk_rows(
                    files, path, row["stored_path"], file_digest, info
                )

        cached_metadata = (
            self.recorded.limit(0) if cached_metadata is None else cached_metadata
        )
        cached_stats = cached_metadata.select(
            "stored_path", "size_bytes", "modified_micros"
        )
        candidates = (
            paths.select("stored_path")
            .distinct()
            .join(cached_stats, "stored_path", "left")
        )
        return _compute_file_metadata(
            repartition_sorted_ranges(self._located(candidates), "file"), inspect_file
        )

    def fetch(self, requests: DataFrame, share: FileSource) -> DataFrame:
        """Download each (``content_hash``, ``remote_path``) from the share to its ``stored_path``.

        Folder and client sources are streamed, so files can be any size. Returns metadata for each
        download, which is stored only if its hash matches the request. A failed or incomplete
        download produces no row and leaves the store unchanged.
        """
        files, base = open_root(self.root)
        files.create_dir(f"{base}/{QUARANTINE}")
        requested_files = requests.select("content_hash", "remote_path", "stored_path")
        requests = self._located(requested_files).filter("file IS NOT NULL")

        def verify_and_store(row, source: BinaryIO):
            quarantine_prefix = f"{base}/{QUARANTINE}/{posixpath.basename(row['file'])}"
            temp_path = f"{quarantine_prefix}-{uuid.uuid4().hex}"
            target_path = inside(base, row["file"])
            # Verify small files in memory. All tasks share the quarantine folder, so moving files
            # out of it would cause contention.
            first_block = source.read(BLOCK_BYTES)
            if len(first_block) < BLOCK_BYTES:
                file_digest = digest(pa.BufferReader(first_block))
                if file_digest.actual_hash == row["content_hash"]:
                    _back_up_corrupt_file(files, target_path, temp_path)
                    write_whole(files, target_path, [first_block])
                    return _read_file_chunk_rows(
                        files, target_path, row["stored_path"], file_digest
                    )
            with files.open_output_stream(temp_path, compression=None) as temp_file:
                try:
                    file_digest = digest(source, temp_file, first_block)
                except OSError:
                    temp_file.close()
                    files.delete_file(temp_path)
                    raise
            if file_digest.actual_hash != row["content_hash"]:
                # A share may return the same bad content on every sync, so deduplicate by hash.
                if files.get_file_info(
                    rejected_path := f"{quarantine_prefix}-{file_digest.actual_hash}"
                ).is_file:
                    files.delete_file(temp_path)
                else:
                    files.move(temp_path, rejected_path)
                return _read_file_chunk_rows(
                    files, rejected_path, row["stored_path"], file_digest
                )
            _back_up_corrupt_file(files, target_path, temp_path)
            files.create_dir(posixpath.dirname(target_path))
            files.move(temp_path, target_path)
            return _read_file_chunk_rows(
                files, target_path, row["stored_path"], file_digest
            )

        if callable(share):
            batches = (
                materialize(
                    _compute_file_metadata(
                        responses,
                        lambda row: verify_and_store(row, pa.BufferReader(row["body"])),
                    )
                )
                for responses in share(requests)
            )
            return reduce(DataFrame.union, batches)

        if isinstance(share, PagedShare):
            open_remote = share.open
        else:
            open_remote = partial(_open_relative_file, *open_root(share))
            requests = requests.withColumn(
                "remote_path", path_below("remote_path", "")
            ).dropna()

        def download_partition(rows: Iterable[dict]) -> Iterator[dict]:
            failures = 0
            for row in (row for row in rows if failures < MAX_CONSECUTIVE_FAILURES):
                try:
                    with open_remote(row["remote_path"]) as source:
                        chunk_rows = verify_and_store(row, source)
                except FileNotFoundError:
                    failures = 0
                except TRANSIENT_ERRORS:
                    failures += 1
                else:
                    failures = 0
                    yield from chunk_rows

        sorted_requests = spread(requests, neighbourhood("file")).sortWithinPartitions(
            "file"
        )
        downloaded_chunks = map_partitions(
            sorted_requests, download_partition, _FILE_CHUNK_SCHEMA
        )
        return settle(aggregate_text_chunks(downloaded_chunks))

    def fresh_facts(self) -> DataFrame:
        paths = self.recorded.select("stored_path").union(
            self.catalogue.select("stored_path")
        )
        return self.examine(paths).filter("actual_hash IS NOT NULL")

    def verify(self, files: DataFrame, strict: bool = False) -> DataFrame:
        integrity_check = materialize_sound if strict else None
        return classify_hashed_files(
            hash_stored_files(self._located(files), self.root, integrity_check)
        )

    def facts_of(self, requested_files: DataFrame, *columns: str) -> DataFrame:
        return self.recorded.select("stored_path", *columns)

    def access_lists(self, requested_files: DataFrame) -> DataFrame:
        """Parse access list files, verifying their hashes on every read since they grant access."""
        files, base = open_root(self.root)

        def read_verified_text(row):
            path = row["file"] and inside(base, row["file"])
            if path and files.get_file_info(path).is_file:
                with files.open_input_file(path) as stream:
                    expected_hash = row["content_hash"] or posixpath.basename(
                        row["stored_path"]
                    )
                    if (file_digest := digest(stream)).actual_hash == expected_hash:
                        for chunk in (
                            iter_line_chunks(stream) if file_digest.is_text else ()
                        ):
                            yield {"file_id": row["file_id"], "text": chunk.decode()}
                        return
            yield {"file_id": row["file_id"], "text": None}

        hashes = self.catalogue.selectExpr("id AS file_id", "content_hash")
        with_hashes = lookup_join(
            requested_files.select("file_id", "stored_path"), hashes, "file_id", "left"
        )
        partitioned = spread(self._located(with_hashes), "file_id")
        return materialize(
            access_lists(
                map_rows(partitioned, read_verified_text, "file_id bigint, text string")
            )
        )

    def as_files(self, requested_files: DataFrame, scratch_folder: str) -> Column:
        relative_path = coalesce(self.layout("stored_path"), lit("missing"))
        return concat_ws("/", lit(mounted_path(self.root)), relative_path)

    def _located(self, df: DataFrame) -> DataFrame:
        return df.withColumn("file", self.layout("stored_path"))


def _back_up_corrupt_file(files: fs.FileSystem, path: str, backup_prefix: str) -> None:
    if files.get_file_info(path).is_file:
        write_whole(files, f"{backup_prefix}-damaged", file_blocks(files, path))


def _open_relative_file(
    files: fs.FileSystem, base: str, relative_path: str
) -> pa.NativeFile:
    path = inside(base, relative_path)
    if not files.get_file_info(path).is_file:
        raise FileNotFoundError(path)
    return files.open_input_file(path)


def _compute_file_metadata(
    df: DataFrame, read_chunks: Callable[[dict], Iterator[dict]]
) -> DataFrame:
    return aggregate_text_chunks(map_rows(df, read_chunks, _FILE_CHUNK_SCHEMA))


def _read_file_chunk_rows(
    files: fs.FileSystem,
    path: str,
    stored_path: str,
    file_digest: FileDigest,
    info: fs.FileInfo | None = None,
) -> Iterator[dict]:
    """Yield one row per text chunk, which Spark uses to classify the file."""
    metadata = {
        "stored_path": stored_path,
        "size_bytes": file_digest.size_bytes,
        "modified_micros": modified_micros(info or files.get_file_info(path)),
        "actual_hash": file_digest.actual_hash,
    }
    if not file_digest.notable:
        yield metadata | {"piece_no": 0, "piece": PLACEHOLDER_LINE}
        return
    with files.open_input_file(path) as source:
        for index, chunk in enumerate(iter_line_chunks(source, abridged=True)):
            yield metadata | {"piece_no": index, "piece": chunk}
