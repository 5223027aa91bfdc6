"""Tests for store verification in batches and by byte range, using synthetic corrupt data."""

import os
from dataclasses import replace
from pathlib import Path
from random import Random

import pytest

from shelfmark.cli import main
from shelfmark.errors import CorruptContentError
from shelfmark.functions.hashing import BLOCK_BYTES
from shelfmark.plans.download import download_to_table
from shelfmark.plans.maintenance import rescan_bodies
from shelfmark.plans.patrol import FILE_BYTES, patrol, get_patrol_checkpoint
from shelfmark.schemas import BODIES, BODY_FACTS, DAMAGED_FILES, FILES
from shelfmark.sources import file_hashes
from shelfmark.sources.shares import create_mirror_share
from shelfmark.workspace import materialize
from tests.helpers import (
    block_hash,
    make_body_rows,
    populate_site,
    make_df,
    get_stored_path,
    rows,
)


@pytest.fixture
def root(site, tmp_path) -> Path:
    site.settings = replace(site.settings, store_root=str(tmp_path / "store"))
    (tmp_path / "store/importer/files").mkdir(parents=True)
    return tmp_path / "store"


def store_body(root: Path, body: bytes, replacement: bytes | None = None) -> Path:
    """Write ``body``, or ``replacement`` if given, to the body's path with a fixed mtime."""
    path = root / get_stored_path(body)[1:]
    path.write_bytes(body if replacement is None else replacement)
    os.utime(path, ns=(10**18, 10**18))
    return path


def file_rows(bodies) -> list[tuple]:
    return [
        (10 * n, block_hash(body), get_stored_path(body))
        for n, body in enumerate(bodies)
    ]


def make_mirror_share(spark, bodies):
    return create_mirror_share(
        make_df(spark, BODIES, make_body_rows(bodies)), "/importer/files"
    )


def test_patrol_resumes_from_checkpoint_and_download_repairs_bodies_table(
    spark, site, monkeypatch
):
    bodies = [bytes(3 * FILE_BYTES), b"rotten", b"fine"]
    populate_site(site, {FILES: file_rows(bodies), BODIES: make_body_rows(bodies)})
    rescan_bodies(site, site.content())
    populate_site(
        site,
        {
            BODIES: [
                *make_body_rows(bodies[::2]),
                (get_stored_path(b"rotten"), b"r0tten"),
            ]
        },
    )

    def fail_after_first_batch(files_df):
        if get_patrol_checkpoint(site) is not None:
            raise ConnectionError
        return site.content().verify(files_df)

    content = site.content()
    monkeypatch.setattr(content, "verify", fail_after_first_batch)
    with pytest.raises(ConnectionError):
        patrol(site, content, 4 * FILE_BYTES)
    assert get_patrol_checkpoint(site) == 0

    resumed_df = patrol(site, site.content(), 4 * FILE_BYTES)
    assert rows(resumed_df, "file_id", "status") == [(10, "mismatch"), (20, "ok")]
    with pytest.raises(CorruptContentError, match="file 10 "):
        site.content().verify(site.state.read(FILES), strict=True)
    hashes_df = site.state.read(FILES).selectExpr(
        "content_hash", "'/lab/s/x' AS remote_path"
    )
    download_to_table(site, hashes_df, make_mirror_share(spark, bodies))
    assert rows(site.state.read(BODIES)) == sorted(make_body_rows(bodies))


def test_large_files_are_hashed_in_ranges(spark, site, root, monkeypatch):
    monkeypatch.setattr(file_hashes, "RANGE_BLOCKS", 2)
    sizes = [2 * BLOCK_BYTES, 2 * BLOCK_BYTES + 1, 4 * BLOCK_BYTES, 5 * BLOCK_BYTES + 7]
    bodies = [Random(size).randbytes(size) for size in sizes]
    stored_bodies = [*bodies[:-1], bodies[-1][::-1]]
    for body, replacement in zip(bodies, stored_bodies):
        store_body(root, body, replacement)
    duplicate_row = (50, *file_rows(bodies)[1][1:])
    traversal_row = (60, "h", "/importer/../../secret")
    files_df = make_df(spark, FILES, [*file_rows(bodies), duplicate_row, traversal_row])

    actual = rows(
        site.content().verify(files_df), "file_id", "actual_hash", "size_bytes"
    )
    expected = [
        (block_hash(body), len(body)) for body in [*stored_bodies, stored_bodies[1]]
    ]
    assert [row[1:] for row in actual] == [*expected, (None, None)]
    with pytest.raises(CorruptContentError, match="file 30 "):
        site.content().verify(files_df, strict=True)


def test_strict_task_stops_reading_after_first_mismatch(spark, site, root, monkeypatch):
    monkeypatch.setattr(file_hashes, "spread", lambda df, key: df.coalesce(1).sort(key))
    store_body(root, b"rotten", b"r0tten")
    store_body(root, b"unread")
    files_df = make_df(spark, FILES, file_rows([b"lost", b"rotten", b"unread"]))
    input_df = files_df.selectExpr("*", "substr(stored_path, 2) AS file")
    assert rows(
        file_hashes.hash_stored_files(input_df, str(root), materialize), "id"
    ) == [(0,), (10,)]
    with pytest.raises(CorruptContentError, match="file 10 "):
        site.content().verify(files_df, strict=True)
    remaining_df = site.content().verify(files_df.filter("id != 10"), strict=True)
    assert rows(remaining_df, "status") == [("missing",), ("ok",)]


def test_patrol_cli_handles_empty_site(site, tmp_path, capsys):
    config = tmp_path / "site.toml"
    config.write_text(f'root = "{site.root}"\nshare = "{tmp_path}/share"')
    assert main(["patrol", "--waves", "1", str(config)]) == 0
    assert capsys.readouterr().out == "none\nThe pass is complete.\n"
    assert not site.state.snapshot().has(BODY_FACTS)
    with pytest.raises(ValueError):
        patrol(site, site.content(), max_waves=0)


def test_files_are_hashed_in_path_order(spark, root):
    files_df = make_df(spark, FILES, file_rows([b"%d" % n for n in range(200)]))
    input_df = files_df.selectExpr("*", "substr(stored_path, 2) AS file")
    hashed_df = file_hashes.hash_stored_files(input_df, str(root))
    hashed_rows = rows(
        hashed_df.select("_metadata.file_name", "_metadata.row_index", "file")
    )
    assert [file for *_, file in hashed_rows] == [
        file for (file,) in rows(input_df, "file")
    ]
