"""Tests for catalog sync across successive polls. All email addresses are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from shelfmark import schemas
from shelfmark.errors import IntegrityError
from shelfmark.operators.integrity import find_new_row_violations, find_null_violations
from shelfmark.plans.catalog_sync import CatalogTransaction, sync_catalog
from shelfmark.plans.maintenance import check_catalog
from shelfmark.plans.poll import Poll
from shelfmark.plans.site import STATE_TABLES, Site
from shelfmark.queries import sync as queries
from shelfmark.queries.context import trial_site
from shelfmark.schemas import (
    ACCESS_LOG,
    CATALOG_TABLES,
    FILES,
    STUDIES,
    VERSION_FILES,
    VERSIONS,
)
from shelfmark.sources.content import TableContent
from tests.helpers import (
    block_hash,
    make_body_rows,
    populate_site,
    fingerprint,
    make_df,
    get_stored_path,
    make_poll_rows,
    rows,
    write_tables,
)

CONFLICTING_FILES = [
    ("/lab/calm/a", b"1"),
    ("/lab/torn/a", b"1"),
    ("/lab/torn/a", b"2"),
]


def sync_poll(site: Site, poll_number: int, files, publish: bool = False) -> None:
    pairs = list(files.items()) if isinstance(files, dict) else files
    listing = make_df(site.spark, schemas.LISTING, make_poll_rows(poll_number, pairs))
    bodies = make_df(
        site.spark, schemas.BODIES, make_body_rows(body for _, body in pairs)
    )
    sync_catalog(site, Poll(listing, site.settings), TableContent(bodies), publish)


def catalogue(site: Site) -> dict[str, list]:
    return {table.name: rows(site.state.read(table)) for table in CATALOG_TABLES}


def test_sync_tracks_study_edits_reverts_and_access_changes(site):
    original = {"a": b"1", "copy/a": b"1", "access.txt": b"p@x.org"}
    edited = {**original, "a": b"2", "access.txt": b"not an email"}
    reverted = {**original, "access.txt": b"q@x.org"}
    for poll_number, files in enumerate([original, edited, reverted]):
        sync_poll(
            site, poll_number, {f"/lab/s/{path}": body for path, body in files.items()}
        )

    state = site.state.snapshot()
    assert rows(state.versions) == [
        (1, 1, fingerprint(original), None, None, None),
        (2, 1, fingerprint(edited), None, None, None),
    ]
    ordered_bodies = [b"1", b"p@x.org", b"2", b"not an email", b"q@x.org"]
    assert rows(state.files) == [
        (n + 1, block_hash(b), get_stored_path(b)) for n, b in enumerate(ordered_bodies)
    ]
    assert rows(state.version_files, "study_version_id", "file_path", "file_id") == [
        *[(1, "a", 1), (1, "access.txt", 2), (1, "copy/a", 1)],
        *[(2, "a", 3), (2, "access.txt", 4), (2, "copy/a", 1)],
    ]
    assert rows(state.access_log) == [(1, 1, 2), (2, 1, 5)]


@pytest.mark.parametrize("retire", [False, True])
def test_sync_updates_availability_from_listing(site, retire):
    site.settings = replace(site.settings, retire_vanished_orgs=retire)
    existing = [
        (1, 1, "lab", "back", False),
        (2, 1, "lab", "gone", None),
        (3, 2, "far", "s", True),
    ]
    populate_site(site, {STUDIES: existing})
    sync_poll(site, 1, {"/lab/back/a": b"1", "/new/s/a": b"1"})
    assert rows(site.state.read(STUDIES), "id", "org_id", "available") == [
        (1, 1, True),
        (2, 1, False),
        (3, 2, not retire),
        (4, 3, True),
    ]


def test_new_ids_skip_dangling_references_and_repaired_files_keep_ids(site):
    dangling = {VERSION_FILES: [(70, 80, "x", None)], ACCESS_LOG: [(1, 90, 5)]}
    populate_site(site, {FILES: [(5, block_hash(b"1"), "/lost/place")], **dangling})
    sync_poll(site, 1, {"/lab/s/a": b"1", "/lab/s/b": b"2"})
    assert rows(site.state.read(FILES), "id", "stored_path") == [
        (5, get_stored_path(b"1")),
        (81, get_stored_path(b"2")),
    ]
    assert rows(site.state.read(VERSIONS), "id", "study_id") == [(71, 91)]
    assert rows(site.state.read(schemas.FETCH_PLAN), "action") == [("adopt",)] * 2


def test_sync_allows_multiple_names_for_one_org_id(site):
    populate_site(site, {STUDIES: [(1, 7, "lab", "s", True), (2, 7, "Lab", "t", True)]})
    sync_poll(site, 1, {"/Lab/s/a": b"1"})
    assert rows(site.state.read(STUDIES))[-1] == (3, 7, "Lab", "s", True)


def test_sync_skips_only_the_conflicting_study(site):
    sync_poll(site, 1, CONFLICTING_FILES)
    state = site.state.snapshot()
    assert rows(state.versions, "study_id") == [(1,)]
    assert rows(state.read(schemas.CONFLICTING_STUDIES), "study_name") == [("torn",)]
    assert (
        rows(state.read(schemas.REJECTED_ENTRIES), "reason") == [("path_conflict",)] * 2
    )


def test_strict_sync_is_atomic(site):
    site.settings = replace(site.settings, strict=True)
    sync_poll(site, 1, {"/lab/calm/a": b"0"})
    before = catalogue(site)
    with pytest.raises(IntegrityError):
        sync_poll(site, 2, CONFLICTING_FILES)
    assert catalogue(site) == before
    assert rows(site.state.read(schemas.VIOLATIONS)) == [
        ("unique", "study_version_files", "study_version_id,file_path", "3", "a", 2)
    ]


def test_failed_sync_commits_nothing_and_rerun_is_idempotent(
    spark, site, tmp_path, monkeypatch
):
    files = {"/lab/s/a": b"1", "/lab/s/access.txt": b"p@x.org", "/far/t/a": b"2"}
    reference_site = Site(spark, tmp_path / "undisturbed", site.settings)
    sync_poll(reference_site, 1, files)

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CatalogTransaction, "add_versions", raise_connection_error)
        sync_poll(site, 1, files)
    assert list(Path(site.root, "state", FILES.name).iterdir())
    assert not any(catalogue(site).values())

    for _ in range(2):
        sync_poll(Site(spark, site.root, site.settings), 1, files)
        assert catalogue(site) == catalogue(reference_site)


def test_sync_job_count_is_bounded_and_lower_for_unchanged_input(spark, site):
    def count_sync_jobs(poll_number: int, body: bytes) -> int:
        get_total_jobs = spark._jsc.sc().dagScheduler().numTotalJobs
        before = get_total_jobs()
        sync_poll(
            site, poll_number, {"/lab/s/a": body, "/lab/s/access.txt": body + b"@x.org"}
        )
        return get_total_jobs() - before

    _, changed_jobs, unchanged_jobs = (
        count_sync_jobs(*poll) for poll in enumerate([b"p", b"q", b"q"])
    )
    assert unchanged_jobs < changed_jobs < 70


def test_create_missing_tables_is_idempotent_and_preserves_rows(site):
    populate_site(site, {ACCESS_LOG: [(1, 2, 3)]})
    site.create_missing_tables()
    site.create_missing_tables()
    state = site.state.snapshot()
    assert state.number == 2 and all(state.has(table) for table in STATE_TABLES)
    assert rows(state.access_log) == [(1, 2, 3)]


def test_incremental_check_reports_only_new_row_violations(spark):
    old_rows = {
        FILES: [(1, "h", "p"), (2, "twice", "q"), (3, "twice", "r")],
        ACCESS_LOG: [(1, 8, 8)],
    }
    new_rows = {FILES: [(4, "h", None)], ACCESS_LOG: [(2, 9, 1)]}
    added = {table: make_df(spark, table, values) for table, values in new_rows.items()}
    existing = {
        table: make_df(spark, table, old_rows.get(table, []))
        for table in CATALOG_TABLES
    }
    assert rows(find_new_row_violations(added, existing)) == [
        ("foreign_key", "study_access", "study_id", "9", "", 1),
        ("required", "catalog_files", "stored_path", "", "", 1),
        ("unique", "catalog_files", "content_hash", "h", "", 2),
    ]
    assert rows(find_null_violations(existing | added)) == [
        ("catalog_files", "stored_path", 1)
    ]


def test_valid_keys_of_large_tables_are_not_shuffled_as_strings(spark, many_partitions):
    def find_violations(files: list[tuple], access: list[tuple]):
        added = {
            FILES: make_df(spark, FILES, files),
            ACCESS_LOG: make_df(spark, ACCESS_LOG, access),
        }
        return find_new_row_violations(added, existing)

    old_rows = {FILES: [(1, "h", "p"), (2, "same", "q"), (3, "same", "r")]}
    old_rows[STUDIES] = [(8, 1, "lab", "s", True)]
    existing = {
        table: make_df(spark, table, old_rows.get(table, []))
        for table in CATALOG_TABLES
    }
    violations_df = find_violations([(4, "new", "s")], [(1, 8, 4), (2, 8, 3)])
    assert (
        "hashpartitioning"
        not in violations_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rows(violations_df) == []
    assert rows(find_violations([(4, "h", "s")], [(1, 1, 4), (2, 8, 8)])) == [
        ("foreign_key", "study_access", "file_id", "8", "", 1),
        ("foreign_key", "study_access", "study_id", "1", "", 1),
        ("unique", "catalog_files", "content_hash", "h", "", 2),
    ]


def test_full_check_reports_existing_violations(site):
    files = [(1, "twice", "p"), (2, "twice", "q"), (2, "h", "r")]
    populate_site(site, {FILES: files, ACCESS_LOG: [(1, 8, 2), (2, 8, 1)]})
    assert rows(check_catalog(site)) == [
        ("foreign_key", "study_access", "study_id", "8", "", 2),
        ("unique", "catalog_files", "content_hash", "twice", "", 2),
        ("unique", "catalog_files", "id", "2", "", 2),
    ]


@pytest.mark.parametrize(
    "query", [queries.catalog_sync_strict, queries.catalog_sync_restart]
)
def test_new_version_does_not_reuse_id_from_dangling_outcome(
    spark, tmp_path, monkeypatch, query
):
    def capture_site(*args, **kwargs) -> Site:
        sites.append(trial_site(*args, **kwargs))
        return sites[-1]

    sites = []
    outcome = (1, "validation", 9_000_000_000, 0, "of a lost version", 5)
    monkeypatch.setattr(queries, "trial_site", capture_site)
    tables = {
        schemas.LISTING: make_poll_rows(1, {"/lab/s/a": b"1"}),
        schemas.OUTCOMES: [outcome],
    }
    query(spark, write_tables(tmp_path, tables))
    state = sites[0].state.snapshot()
    assert (rows(state.versions, "id"), rows(state.outcomes)) == (
        [(9_000_000_001,)],
        [outcome],
    )
