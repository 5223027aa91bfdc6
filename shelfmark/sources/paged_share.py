"""Streaming source for a share with a paginated listing API, using page cursors as offsets.

A cursor is only known once the previous page has been fetched, and pages are fetched on the
executors. The stream's consumer therefore saves the :class:`Position` reached by each batch, and
the source derives its next offset from it. Listing entries never pass through the driver.
"""

import json
import math
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Iterator
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

import shelfmark
from shelfmark.schemas import FLAG, LISTING, LONG, TEXT, Table
from shelfmark.sources.folders import open_root
from shelfmark.sources.transfers import open_resumable_download, call_with_retries

# Base page quota per folder per batch, and its maximum multiplier, which caps work lost in a crash.
FOLDER_PAGES, MAX_SHARES = 500, 20

# One row per page, prefixed with the batch's offset fields. ``is_newest`` marks the last page read
# from each folder in the batch. A batch with no folders emits one placeholder row, as does a folder
# whose cursor has ``expired``.
PAGES = Table(
    "pages",
    dict(
        step=LONG,
        poll=LONG,
        previous_poll=LONG,
        unstarted=LONG,
        top_folder=TEXT,
        next_cursor=TEXT,
        is_newest=FLAG,
        expired=FLAG,
        entries=ArrayType(LISTING.schema),
    ),
)


class Page(NamedTuple):
    """A page of listing entries, without ``polled_at``. The last page has no ``next_cursor``.

    ``entry_seq`` must uniquely identify an entry within a poll.
    """

    entries: list[dict]
    next_cursor: str | None


class PagedShare(ABC):
    """Share client, serialized to the executors. Polls are identified by microsecond timestamps.

    Calls that raise ``ConnectionError`` or ``TimeoutError`` are retried with the backoff delays in
    ``retry_waits``, in seconds.
    """

    retry_waits: tuple[float, ...] = (1, 4, 16)

    @abstractmethod
    def poll_after(self, poll: int | None) -> int | None:
        """Return the next poll (the first if ``poll`` is ``None``), or ``None`` if none is ready."""

    @abstractmethod
    def top_folders(self, poll: int) -> Collection[str]:
        """Return a poll's top-level folders. Repeated calls must return the same result."""

    @abstractmethod
    def page(self, poll: int, folder: str, cursor: str | None) -> Page | None:
        """Fetch the page at ``cursor``, or the folder's first page. Requests may be repeated.

        Returns ``None`` if the cursor has expired. The poll is then abandoned for a new one.
        """

    def download(self, path: str, offset: int) -> Iterable[bytes]:
        """Stream a listed file's bytes starting at ``offset``, in chunks of any size.

        Raises:
            FileNotFoundError: The file no longer exists, or the client is list-only (the default).
        """
        raise FileNotFoundError(path)

    def open(self, path: str) -> BinaryIO:
        """Wrap ``download`` in a readable file object that resumes after interruptions."""
        return open_resumable_download(partial(self.download, path), self.retry_waits)


class LiveShare(PagedShare):
    """A share that lists its current state on every poll, instead of replaying past polls."""

    def poll_after(self, poll: int | None) -> int:
        return max(time.time_ns() // 1000, (poll or 0) + 1)


@dataclass(frozen=True)
class CrawlLimits:
    """Per-batch limits: up to ``folders`` cursors, ``pages`` pages each, across ``tasks`` tasks.

    If ``pages`` is unset, a full batch's page budget is divided among the active folders. When only
    a few large folders remain, this avoids the overhead of a new batch every ``FOLDER_PAGES``.
    """

    folders: int = 1000
    pages: int | None = None
    tasks: int = 16

    def pages_each(self, num_active_folders: int) -> int:
        multiplier = min(max(self.folders // max(num_active_folders, 1), 1), MAX_SHARES)
        return FOLDER_PAGES * multiplier if self.pages is None else self.pages


@dataclass(frozen=True)
class Position:
    """Crawl progress: the ``cursors`` of active folders and the number of ``unstarted`` folders.

    If a cursor has ``expired``, the poll ends without being complete.
    """

    step: int = 0
    poll: int | None = None
    previous_poll: int | None = None
    unstarted: int = 0
    cursors: dict[str, str | None] = field(default_factory=dict)
    expired: bool = False

    @property
    def poll_is_over(self) -> bool:
        return not (self.cursors or self.unstarted)

    @property
    def last_whole_poll(self) -> int | None:
        return (
            self.poll if self.poll_is_over and not self.expired else self.previous_poll
        )

    @classmethod
    def stored_at(cls, filesystem: fs.FileSystem, path: str) -> "Position":
        """Load the position from a file, or return the initial position if the file is missing."""
        if not filesystem.get_file_info(path).is_file:
            return cls()
        with filesystem.open_input_file(path) as stream:
            return cls(**json.load(stream))

    @classmethod
    def after(cls, pages: DataFrame) -> "Position":
        """Return the position after a batch of ``PAGES``, collecting one row per folder."""
        last_pages = pages.where("is_newest").drop("entries").collect()
        cursors = {
            row.top_folder: row.next_cursor
            for row in last_pages
            if row.next_cursor is not None
        }
        step, poll, previous_poll, unstarted, *_ = last_pages[0]
        if any(row.expired for row in last_pages):
            return cls(step, poll, previous_poll, expired=True)
        return cls(step, poll, previous_poll, unstarted, cursors)

    def to_json(self) -> str:
        return json.dumps(asdict(self))


def stream_share(
    spark: SparkSession,
    share: PagedShare,
    position_file: str,
    allowed_folders: Collection[str] | None = None,
    limits: CrawlLimits = CrawlLimits(),
    until_micros: float = math.inf,
) -> DataFrame:
    """Stream the ``PAGES`` of all polls, oldest first, limited to ``allowed_folders`` if given.

    No further polls are read after the first one at or after ``until_micros``.
    """
    reader = _PageReader(
        share, *open_root(position_file), allowed_folders, limits, until_micros
    )
    format_name = f"share_pages_{uuid.uuid4().hex}"

    # Capture the client in a closure. Passing it as an option would leak credentials in query plans.
    class SharePagesDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> StructType:
            return PAGES.schema

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return reader

    cloudpickle.register_pickle_by_value(shelfmark)
    spark.dataSource.register(SharePagesDataSource)
    return spark.readStream.format(format_name).load()


@dataclass
class _PageReader(DataSourceStreamReader):
    """Reads each batch from the cursors in its end offset, so a replay requests the same pages."""

    share: PagedShare
    files: fs.FileSystem
    position_path: str
    allowed: Collection[str] | None
    limits: CrawlLimits
    until: float
    offered: Position | None = None

    def initialOffset(self) -> dict:
        return asdict(Position())

    def latestOffset(self) -> dict:
        saved_position = Position.stored_at(self.files, self.position_path)
        self.offered = self._next(saved_position) or self.offered or saved_position
        return asdict(self.offered)

    def _next(self, position: Position) -> Position | None:
        """Add pending folders up to the limit, moving to the next poll if this one has ended."""
        poll = position.poll
        retry_delays = self.share.retry_waits
        if position.poll_is_over:
            if poll is not None and poll >= self.until:
                return None
            if (
                poll := call_with_retries(
                    partial(self.share.poll_after, poll), retry_delays
                )
            ) is None:
                return None
        all_folders = set(
            call_with_retries(partial(self.share.top_folders, poll), retry_delays)
        )
        folders = sorted(
            all_folders if self.allowed is None else all_folders & set(self.allowed)
        )
        pending = (
            folders
            if position.poll_is_over
            else folders[len(folders) - position.unstarted :]
        )
        new_cursors = dict.fromkeys(
            pending[: max(self.limits.folders - len(position.cursors), 0)]
        )
        unstarted = len(pending) - len(new_cursors)
        return Position(
            position.step + 1,
            poll,
            position.last_whole_poll,
            unstarted,
            position.cursors | new_cursors,
        )

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        cursors = list(end["cursors"].items())
        num_tasks = min(len(cursors), self.limits.tasks) or 1
        batch = end | {"pages": self.limits.pages_each(len(cursors))}
        return [
            InputPartition(batch | {"cursors": cursors[i::num_tasks]})
            for i in range(num_tasks)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        offset = partition.value
        schema = to_arrow_schema(PAGES.schema)
        if not offset["cursors"]:
            yield pa.RecordBatch.from_pylist([offset | {"is_newest": True}], schema)
        for folder, cursor in offset["cursors"]:
            for page in self._follow(offset["poll"], folder, cursor, offset["pages"]):
                yield pa.RecordBatch.from_pylist([offset | page], schema)

    def _follow(
        self, poll: int, folder: str, cursor: str | None, max_pages: int
    ) -> Iterator[dict]:
        for remaining in reversed(range(max_pages)):
            page = call_with_retries(
                partial(self.share.page, poll, folder, cursor), self.share.retry_waits
            )
            if page is None:
                yield {"top_folder": folder, "is_newest": True, "expired": True}
                return
            entries, cursor = page
            yield {
                "top_folder": folder,
                "next_cursor": cursor,
                "is_newest": cursor is None or not remaining,
                "entries": [entry | {"polled_at": poll} for entry in entries],
            }
            if cursor is None:
                return
