"""Talking to a remote share from a task: waiting out failures, and resuming broken transfers."""

import io
import time
from collections.abc import Callable, Iterable, Iterator, Sequence

# What a client raises when trying again may help, as after a reset or when it is throttled.
TRANSIENT_ERRORS = (ConnectionError, TimeoutError)


def call_with_retries[T](call: Callable[[], T], waits: Sequence[float]) -> T:
    """The result of ``call``, which is tried once more after each of the ``waits`` in seconds."""
    for seconds in waits:
        try:
            return call()
        except TRANSIENT_ERRORS:
            time.sleep(seconds)
    return call()


def open_resumable_download(
    download: Callable[[int], Iterable[bytes]], waits: Sequence[float]
) -> io.BufferedReader:
    """A body as a file to read. ``download`` gives its chunks from a byte offset on.

    A transfer that breaks goes on where it broke. The ``waits`` start over whenever bytes arrive,
    so a large file gets through any number of interruptions.
    """
    return io.BufferedReader(_ResumableDownload(download, waits))


class _ResumableDownload(io.RawIOBase):
    def __init__(
        self, download: Callable[[int], Iterable[bytes]], waits: Sequence[float]
    ):
        self._download, self._waits = download, waits
        self._chunks: Iterator[bytes] | None = None
        self._received, self._unread = 0, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._unread = self._unread or memoryview(
            call_with_retries(self._next_chunk, self._waits)
        )
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        return size

    def _next_chunk(self) -> bytes:
        """The next bytes, or none at the end. A connection that raises is not used again."""
        chunks, self._chunks = self._chunks, None
        chunks = chunks or filter(None, self._download(self._received))
        chunk = next(chunks, b"")
        self._chunks, self._received = chunks, self._received + len(chunk)
        return chunk
