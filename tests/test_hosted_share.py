"""Tests using a fake hosted share with dropped connections, expired cursors and missing files."""

import json
import sys
from dataclasses import dataclass, field, replace
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from shelfmark import schemas
from shelfmark.cli import main
from shelfmark.sources import file_store
from shelfmark.sources.paged_share import LiveShare, Page
from shelfmark.sources.transfers import open_resumable_download
from tests.helpers import block_hash, make_poll_rows, rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LARGE_BODY = bytes(range(251)) * 20_000
FILES = {
    "/lab/s/a": b"first",
    "/lab/s/large": LARGE_BODY,
    "/lab/s/empty": b"",
    "/lab/t/a": b"second",
}


@dataclass
class FlakyShare(LiveShare):
    """Fake share that lists ``files`` one per page and serves overrides from ``changed``.

    Each connection resets after a third of the file. A ``None`` body marks a deleted file.
    """

    files: dict[str, bytes]
    changed: dict[str, bytes | None] = field(default_factory=dict)
    oldest_cursor: float = 0
    retry_waits = (0,)

    def top_folders(self, poll):
        return ["lab"]

    def page(self, poll, folder, cursor):
        if cursor and poll < self.oldest_cursor:
            return None
        page_index = int(cursor or 0)
        entry = dict(
            zip(schemas.LISTING.columns, make_poll_rows(0, self.files)[page_index])
        )
        return Page(
            [entry], str(page_index + 1) if page_index + 1 < len(self.files) else None
        )

    def download(self, path, offset):
        if (body := (self.files | self.changed)[path]) is None:
            raise FileNotFoundError(path)
        if offset < len(body):
            yield body[offset : offset + len(body) // 3 + 1]
            raise ConnectionResetError(path)


@dataclass
class TimeoutShare(FlakyShare):
    """Fake share that records each download attempt in the ``calls`` file, then times out."""

    calls: Path | None = None

    def download(self, path, offset):
        with self.calls.open("a") as call_log:
            call_log.write("x")
        raise TimeoutError(path)


def open_share() -> FlakyShare:
    return FlakyShare(FILES)


@pytest.fixture
def store(site, tmp_path) -> Path:
    site.settings = replace(site.settings, store_root=str(tmp_path / "store"))
    return tmp_path / "store"


def stored(folder: Path) -> list[bytes]:
    return sorted(path.read_bytes() for path in folder.rglob("*") if path.is_file())


@given(
    st.binary(max_size=60), st.lists(st.integers(0, 9), max_size=30), st.integers(1, 70)
)
def test_resumable_download_completes_despite_connection_resets(
    body, bytes_before_reset, block_size
):
    def download(offset):
        yield b""
        if not pending_resets:
            yield body[offset:]
            return
        yield body[offset : offset + pending_resets.pop()]
        raise ConnectionResetError

    pending_resets = list(bytes_before_reset)
    with open_resumable_download(download, [0] * len(bytes_before_reset)) as stream:
        blocks = list(iter(lambda: stream.read(block_size), b""))
    assert blocks == [
        body[start : start + block_size] for start in range(0, len(body), block_size)
    ]


def test_cli_runs_with_configured_share_client(site, tmp_path):
    config_path = tmp_path / "site.toml"
    config_path.write_text(f'root = "{site.root}"\nclient = "{__name__}:open_share"')
    for command in (
        ["refresh"],
        ["download"],
        ["scrub", "--strict"],
        ["publish", "--mend"],
    ):
        assert main([*command, str(config_path)]) == 0
    overview = json.loads(Path(site.root, "dashboard/data/top_level.json").read_text())
    assert [row["study_name"] for row in overview] == ["t", "s"]
    assert stored(Path(site.root, "files")) == sorted(FILES.values())

    Path(site.root, "files", block_hash(b"first")).write_bytes(b"f1rst")
    assert main(["scrub", "--strict", str(config_path)]) == 1
    assert main(["patrol", str(config_path)]) == 1
    assert rows(site.state.read(schemas.DAMAGED_FILES), "content_hash") == [
        (block_hash(b"first"),)
    ]
