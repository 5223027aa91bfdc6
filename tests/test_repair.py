"""Tests for repairing a file-backed store during sync, using synthetic corrupt data."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from shelfmark import schemas
from shelfmark.errors import CorruptContentError
from shelfmark.functions.paths import path_below
from shelfmark.operators.bodies import body_facts
from shelfmark.operators.content import verify_files
from shelfmark.plans.maintenance import rescan_bodies
from shelfmark.plans.poll import Poll
from tests.helpers import block_hash, populate_site, make_df, make_poll_rows, rows


@pytest.fixture
def root(site, tmp_path) -> Path:
    site.settings = replace(
        site.settings, store_root=str(tmp_path / "store"), rehash_bodies=True
    )
    return tmp_path / "store"


def write_preserving_mtime(root: Path, stored_path: str, body: bytes) -> Path:
    """Write a file, preserving its mtime if it already exists."""
    path = root / stored_path.lstrip("/")
    path.parent.mkdir(parents=True, exist_ok=True)
    mtime_ns = path.stat().st_mtime_ns if path.exists() else 10**18
    path.write_bytes(body)
    os.utime(path, ns=(mtime_ns, mtime_ns))
    return path


def make_poll(site, bodies) -> Poll:
    listing = make_poll_rows(1, {f"/lab/s/{n}": body for n, body in enumerate(bodies)})
    return Poll(make_df(site.spark, schemas.LISTING, listing), site.settings)


def test_file_in_legacy_folder_is_rescanned_read_and_linked_in_place(spark, site, root):
    files = [
        (1, block_hash(b"p@x.org"), "/old/people"),
        (2, block_hash(b"q@x.org"), "/old/others"),
    ]
    populate_site(site, {schemas.FILES: [*files, (3, "gone", "/old/../../secret")]})
    paths = [
        write_preserving_mtime(root, "/old/people", b"p@x.org"),
        write_preserving_mtime(root, "/old/others", b"z@x.org"),
    ]
    store = site.content()
    files_df = store.catalogue.selectExpr("id AS file_id", "stored_path")

    assert rows(rescan_bodies(site, store), "stored_path") == [
        ("/old/others",),
        ("/old/people",),
    ]
    assert rows(store.access_lists(files_df)) == [
        (1, ["p@x.org"]),
        (2, None),
        (3, None),
    ]
    links = rows(files_df.select("file_id", store.as_files(files_df, "unused")))
    assert links == list(enumerate(map(str, [*paths, root / "missing"]), start=1))


def test_path_below_accepts_only_normalized_subpaths(spark):
    paths = [
        "/a/b/c",
        "/a/..b",
        "/a",
        "/a/",
        "/ab/c",
        "/a//c",
        "/a/b/..",
        "/a/./c",
        "a/b",
        None,
    ]
    paths_df = make_df(spark, "path string", zip(paths))
    relative_paths_df = paths_df.select(path_below("path", "/a").alias("rest"))
    assert rows(relative_paths_df.dropna()) == [("..b",), ("b/c",)]


def test_strict_verification_fails_fast(spark):
    """Evaluating the last body would raise a division-by-zero error instead."""
    bodies_df = spark.range(0, 3, 1, 1).selectExpr(
        "string(id) AS stored_path", "binary(string(6 DIV (2 - id))) AS body"
    )
    files = [(10, block_hash(b"3"), "0"), (11, "wrong", "1"), (12, "unread", "2")]
    with pytest.raises(CorruptContentError, match="file 11 "):
        verify_files(
            make_df(spark, schemas.FILES, files), body_facts(bodies_df), strict=True
        )
