"""Tests for each report on small inputs, with hand-computed results and fake emails."""

import pytest

from shelfmark.queries.index import discover_queries
from shelfmark.schemas import (
    ACCESS_LOG,
    BODIES,
    FILES,
    GRANTS,
    LISTING,
    OUTCOMES,
    STUDIES,
    VERSION_FILES,
    VERSIONS,
)
from tests.helpers import (
    block_hash,
    make_body_rows,
    timestamp_for_day,
    get_stored_path,
    meta,
    rows,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, tables: dict) -> list[tuple]:
        return rows(discover_queries()[name](spark, write_tables(tmp_path, tables)))

    return run_report


def study(number: int, org: str = "lab", available: bool | None = True) -> tuple:
    return number, len(org), org, f"s{number}", available


def version(number: int, study_id: int, loaded=None, loads=None, valid=None) -> tuple:
    return number, study_id, f"v{number}", valid, loads, loaded


def make_version_file_rows(**paths_by_version: dict[str, int]) -> list[tuple]:
    """Build version file rows from keyword arguments such as ``v1={"path": file_id}``."""
    return [
        (int(name[1:]), file_id, path, None)
        for name, paths in paths_by_version.items()
        for path, file_id in paths.items()
    ]


def stored(*bodies: bytes | None) -> dict:
    """Build file and body rows with IDs from 1 and hashes ``h<id>``; ``None`` is a missing body."""
    indexed_bodies = list(enumerate(bodies, start=1))
    return {
        FILES: [(n, f"h{n}", f"p{n}") for n, _ in indexed_bodies],
        BODIES: [(f"p{n}", body) for n, body in indexed_bodies if body is not None],
    }


def entry(
    seq: int, poll_day: int, path: str, content_hash: str | None, size=None, kind="file"
) -> tuple:
    return seq, timestamp_for_day(poll_day), kind, path, content_hash, None, size


def make_validation_outcome(
    number: int, version_id: int, status_code: int | None, timestamp=None, output=None
) -> tuple:
    return number, "validation", version_id, status_code, output, timestamp


def make_import_outcome(
    number: int, version_id: int, status_code: int | None, timestamp=None
) -> tuple:
    return number, "import", version_id, status_code, None, timestamp


def test_version_diff_treats_rename_as_remove_and_add_and_handles_empty_version(report):
    tables = {
        VERSIONS: [version(1, 7), version(2, 8), version(5, 7), version(6, 7)],
        VERSION_FILES: make_version_file_rows(
            v1={"a": 1, "b": 2}, v2={"x": 1}, v5={"A": 1, "b": 3}
        ),
    }
    assert report("version_diff", tables) == [
        (5, "A", 7, 1, "added", None, 1),
        (5, "a", 7, 1, "removed", 1, None),
        (5, "b", 7, 1, "changed", 2, 3),
        (6, "A", 7, 5, "removed", 1, None),
        (6, "b", 7, 5, "removed", 3, None),
    ]


def test_file_history_starts_new_interval_after_empty_version(report):
    tables = {
        VERSIONS: [version(n, 7) for n in (1, 3, 4, 8, 9)],
        VERSION_FILES: make_version_file_rows(
            v1={"a": 1}, v2={"a": 1}, v3={"a": 1}, v8={"a": 1}, v9={"a": 2}
        ),
    }
    assert report("file_history", tables) == [
        (7, "a", 1, 3, 1, 2, False),
        (7, "a", 8, 8, 1, 1, False),
        (7, "a", 9, 9, 2, 1, True),
    ]


def test_drift_ignores_access_files_and_counts_unknown_hashes_as_changed(report):
    listed_files = {
        "same": "h1",
        "edited": "new",
        "dangling": "h1",
        "extra": "h1",
        "d/access.txt": "x",
    }
    loaded_files = {"same": 1, "edited": 1, "dangling": 9, "gone": 1, "access.txt": 1}
    tables = stored(b"") | {
        STUDIES: [study(1), study(2), study(3)],
        VERSIONS: [
            version(1, 1, True),
            version(2, 1, True),
            version(3, 1),
            version(4, 2, True),
        ],
        VERSION_FILES: make_version_file_rows(v2=loaded_files, v4={"a": 1}),
        LISTING: [
            entry(0, 1, "/lab/s2/a", "h1"),
            entry(1, 2, "/lab/s1/same", "overtaken"),
            *(
                entry(2 + n, 2, f"/lab/s1/{path}", listed_files[path])
                for n, path in enumerate(listed_files)
            ),
        ],
    }
    assert report("loaded_drift", tables) == [(1, 2, 1, 1, 1, 2), (2, 4, 0, 0, 1, 0)]


def test_listing_changes_uses_latest_hash_and_treats_empty_poll_as_removal(report):
    listing = [
        entry(1, 1, "a", "h1"),
        entry(2, 1, "b", "h1"),
        entry(3, 2, "a", "h2"),
        entry(4, 2, "a", "h1", size=5),
        entry(5, 2, "b", "h2"),
        entry(6, 2, "c", None),
        entry(7, 3, "a", "h1", kind="deleted"),
        entry(8, 4, "B", "h2"),
    ]
    assert report("listing_changes", {LISTING: listing}) == [
        (timestamp_for_day(2), "b", "changed", "h1", "h2"),
        (timestamp_for_day(3), "a", "removed", "h1", None),
        (timestamp_for_day(3), "b", "removed", "h2", None),
        (timestamp_for_day(4), "B", "added", None, "h2"),
    ]


def test_duplicate_content_counts_distinct_locations(report):
    files = [
        ("/lab/s/a", "h1", 3),
        ("/lab/s/a", "h1", 5),
        ("/lab/s/Z", "h1", None),
        ("/other/s/a", "h1", 4),
        ("/lab/t", "one place", 1),
        ("/lab/t/", "one place", 1),
        ("malformed", "one place", 1),
        ("/lab/s/x", "no size", None),
        ("/lab/s/y", "no size", None),
    ]
    listing = [
        entry(99, 1, "/a/a/a", "h1"),
        *(entry(n, 2, *file) for n, file in enumerate(files)),
    ]
    assert report("duplicate_content", {LISTING: listing}) == [
        ("h1", 3, 2, "/lab/s/Z", 5, 10),
        ("no size", 2, 1, "/lab/s/x", None, None),
    ]


def test_storage_counts_shared_files_for_each_org_but_not_as_exclusive(report):
    tables = stored(b"x" * 100, b"x" * 10, None) | {
        STUDIES: [study(1), study(2, "Lab")],
        VERSIONS: [version(1, 1), version(2, 2), version(3, 99)],
        VERSION_FILES: make_version_file_rows(
            v1={"a": 1, "b": 2, "c": 2, "d": 3, "e": 9}, v2={"a": 1}, v3={"b": 2}
        ),
    }
    assert report("storage_by_org", tables) == [
        ("Lab", 1, 100, 1, 100, 0),
        ("lab", 5, 120, 4, 110, 10),
    ]


def test_uncatalogued_bodies_assigns_first_matching_status(report):
    tables = {
        FILES: [(1, block_hash(b"a"), "old/a")],
        BODIES: [
            ("old/a", b"a"),
            ("misnamed", b"a"),
            *make_body_rows([b"a", b"bb", b""]),
        ],
        LISTING: [
            entry(1, 1, "x", block_hash(b"")),
            entry(2, 2, "x", block_hash(b"a")),
            entry(3, 2, "x", block_hash(b"bb"), kind="deleted"),
        ],
    }
    assert set(report("uncatalogued_bodies", tables)) == {
        ("misnamed", 1, block_hash(b"a"), "damaged"),
        (get_stored_path(b"a"), 1, block_hash(b"a"), "duplicate"),
        (get_stored_path(b"bb"), 2, block_hash(b"bb"), "wanted"),
        (get_stored_path(b""), 0, block_hash(b""), "orphan"),
    }


def test_access_changes_skips_unreadable_files_and_is_case_sensitive(report):
    bodies = (
        b"p@x.org\r\n p@x.org\n \nq@x.org",
        b"\xff",
        "P@x.org\nq@x.org\xa0".encode(),
    )
    tables = stored(*bodies) | {
        ACCESS_LOG: [(1, 7, 1), (2, 7, 2), (3, 7, 9), (4, 7, 3), (5, 7, 3)]
    }
    assert report("access_changes", tables) == [
        (1, "p@x.org", 7, "added"),
        (1, "q@x.org", 7, "added"),
        (4, "P@x.org", 7, "added"),
        (4, "p@x.org", 7, "removed"),
    ]


def test_access_report_returns_first_failed_check(report):
    tables = stored(meta("id"), meta(" "), b"p@x.org", None) | {
        STUDIES: [study(n) for n in range(1, 7)],
        VERSIONS: [version(1, 1, False), *(version(n, n, True) for n in range(2, 7))],
        VERSION_FILES: make_version_file_rows(
            v1={"meta": 1},
            v2={"about": 1},
            v3={"meta": 2, "access.txt": 4},
            v4={"meta": 1, "access.txt": 3, "deep/access.txt": 4},
            v5={"META/x": 1, "my_access.txt": 4},
            v6={"meta": 1},
        ),
        ACCESS_LOG: [(1, 6, 99)],
    }
    assert report("access_report", tables) == [
        (1, None, None, "no_active_version"),
        (2, 2, None, "no_meta"),
        (3, 3, None, "no_identifier"),
        (4, 4, "id", "invalid_access"),
        (5, 5, "id", "no_access_file"),
        (6, 6, "id", "ok"),
    ]


def test_identifier_conflicts_uses_latest_versions_and_ignores_case(report):
    tables = stored(meta("é_1"), meta("É_1"), meta("é-1")) | {
        STUDIES: [study(1), study(2, available=False), study(3), study(4)],
        VERSIONS: [
            version(1, 1),
            version(2, 2),
            version(3, 3),
            version(4, 4, True),
            version(5, 4),
        ],
        VERSION_FILES: make_version_file_rows(
            v1={"meta": 1}, v2={"meta": 2}, v3={"meta": 3}, v4={"meta": 1}
        ),
    }
    assert report("identifier_conflicts", tables) == [
        (1, "lab", "s1", "é_1", "portal:É_1", 2),
        (2, "lab", "s2", "É_1", "portal:É_1", 2),
    ]


def test_outcome_stats_picks_latest_status_by_id_even_if_null(report):
    tables = {
        STUDIES: [study(1)],
        VERSIONS: [version(1, 1), version(2, 1), version(3, 99)],
        OUTCOMES: [
            *(make_import_outcome(1, 1, 3, 50), make_import_outcome(2, 2, 0)),
            *(make_import_outcome(3, 1, None, 20), make_import_outcome(4, 3, 0)),
        ],
    }
    assert report("outcome_stats", tables) == [
        ("import", "org", "lab", None, None, 3, 2, 50, None),
        ("import", "study", "lab", 1, None, 3, 2, 50, None),
        ("import", "total", None, None, None, 3, 2, 50, None),
        ("import", "version", "lab", 1, 1, 2, 1, 50, None),
        ("import", "version", "lab", 1, 2, 1, 1, None, 0),
    ]


def test_import_joins_latest_validation_as_of_import_time(report):
    outcomes = [
        *(
            make_validation_outcome(1, 1, 0, 10),
            make_validation_outcome(2, 1, 3, 10),
            make_validation_outcome(3, 1, None, 20),
        ),
        *(
            make_validation_outcome(4, 1, 0),
            make_import_outcome(1, 1, 0, 9),
            make_import_outcome(2, 1, 1),
            make_import_outcome(3, 1, 0, 10),
        ),
        *(make_import_outcome(4, 1, 0, 19), make_import_outcome(5, 1, 3, 25)),
    ]
    assert report("validation_vs_import", {OUTCOMES: outcomes}) == [
        ("ERROR", "WARNING", 1, 1.0),
        ("NONE", "ERROR", 1, 0.5),
        ("NONE", "SUCCESS", 1, 0.5),
        ("WARNING", "SUCCESS", 2, 1.0),
    ]


def test_time_to_load_allows_negative_durations_and_uses_discrete_quantiles(report):
    outcomes = [make_validation_outcome(n, n, 1, 100) for n in range(1, 6)] + [
        make_validation_outcome(6, 1, 0, 500)
    ]
    outcomes += [
        make_import_outcome(n, n, 3, timestamp)
        for n, timestamp in enumerate([90, 110, 130, 170], start=1)
    ]
    outcomes += [
        make_import_outcome(5, 4, 1, 101),
        make_import_outcome(6, 5, 0),
        make_import_outcome(7, 1, 0, 999),
    ]
    versions = [version(n, 1) for n in range(1, 6)]
    tables = {STUDIES: [study(1)], VERSIONS: versions, OUTCOMES: outcomes}
    assert report("time_to_load", tables) == [("lab", 4, 25.0, 10, 70, 70)]


def test_failure_streak_stays_open_until_success(report):
    attempts = [(1, 0), (2, 1), (2, None), (99, 0), (3, 2), (1, 3), (1, 0), (3, 137)]
    tables = {
        VERSIONS: [version(n, 7) for n in (1, 2, 3)],
        OUTCOMES: [
            make_import_outcome(n, *attempt, -n)
            for n, attempt in enumerate(attempts, start=1)
        ],
    }
    assert report("failure_streaks", tables) == [
        (7, 2, 5, 3, 2, 1),
        (7, 8, 8, 1, 1, None),
    ]


def test_tool_messages_preserves_embedded_colons_and_masks_numbers(report):
    first_output = "ERROR: a: line 12: bad \rERROR: b: line 3: bad \nERROR: none\n error: a: b\nINFO: : "
    second_output = "ERROR: a: line 7: bad "
    outcomes = [
        make_validation_outcome(1, 1, 1, output=first_output),
        make_validation_outcome(2, 2, 1, output=second_output),
    ]
    assert report(
        "tool_messages", {OUTCOMES: [*outcomes, make_import_outcome(1, 1, 0)]}
    ) == [
        ("validation", "ERROR", "line #: bad ", 3, 2, 2),
        ("validation", "INFO", "", 1, 1, 1),
    ]


def test_drilldown_includes_only_unloaded_studies_with_failed_latest_version(report):
    tables = {
        STUDIES: [study(1), study(2), study(3)],
        VERSIONS: [
            *(version(1, 1), version(2, 1, False)),
            *(version(3, 2, True), version(4, 2, False)),
            *(version(5, 3, False), version(6, 3)),
        ],
        OUTCOMES: [
            *(make_validation_outcome(n, n, n) for n in range(1, 7)),
            *(make_import_outcome(1, 2, 1), make_import_outcome(2, 2, None)),
        ],
    }
    assert report("study_drilldown", tables) == [
        (1, 1, "s1", 1, 1, None, None),
        (2, 1, "s1", 2, 2, 2, None),
    ]


def test_org_studies_groups_null_availability_separately(report):
    tables = {
        STUDIES: [
            study(1),
            study(2),
            study(3, available=None),
            study(4, available=False),
        ],
        VERSIONS: [
            version(1, 1, True),
            version(2, 1, True),
            version(3, 3),
            version(4, 99, True),
        ],
    }
    assert report("org_studies", tables) == [
        ("lab", None, 1, 1, 0, 0),
        ("lab", False, 1, 0, 0, 1),
        ("lab", True, 2, 2, 1, 1),
    ]


def test_version_contents_counts_bodies_per_path_and_reports_missing(report):
    tables = stored(b"abc", None) | {
        STUDIES: [study(1)],
        VERSIONS: [version(1, 1), version(2, 1), version(3, 99)],
        VERSION_FILES: [
            *make_version_file_rows(v1={"a": 1, "lost": 2, "dangling": 9}),
            (1, 1, "copy", timestamp_for_day(4)),
        ],
    }
    assert report("version_contents", tables) == [
        (1, "lab", "s1", 4, 2, 6, timestamp_for_day(4)),
        (2, "lab", "s1", 0, 0, 0, None),
    ]


def test_unique_violations_flags_duplicates_unless_case_or_kind_differs(report):
    tables = {
        FILES: [(1, "h", "p"), (2, "h", "q"), (3, "H", "r")],
        VERSION_FILES: make_version_file_rows(v1={"a": 1, "b": 1}),
        OUTCOMES: [make_validation_outcome(1, 1, 0), make_import_outcome(1, 1, 0)],
        GRANTS: [("p@x.org", "portal:A")] * 3,
    }
    assert report("unique_violations", tables) == [
        ("catalog_files", "content_hash", "h", "", 2),
        ("portal_authorities", "email,authority", "p@x.org", "portal:A", 3),
        ("study_version_files", "study_version_id,file_id", "1", "1", 2),
    ]


def test_fk_violations_treats_orphaned_parent_as_present(report):
    tables = stored(b"") | {
        VERSIONS: [version(1, 7)],
        VERSION_FILES: make_version_file_rows(v1={"a": 9, "b": 9}, v2={"a": 1}),
        ACCESS_LOG: [(1, 7, 8)],
        OUTCOMES: [
            make_validation_outcome(1, 1, 0),
            make_validation_outcome(2, 3, 0),
            make_import_outcome(1, 3, 0),
        ],
    }
    assert report("fk_violations", tables) == [
        ("study_access", "file_id", 8, 1),
        ("study_access", "study_id", 7, 1),
        ("study_version_files", "file_id", 9, 2),
        ("study_version_files", "study_version_id", 2, 1),
        ("study_versions", "study_id", 7, 1),
        ("version_outcomes", "study_version_id", 3, 2),
    ]


def test_column_profile_distinguishes_empty_from_null_and_includes_empty_tables(report):
    tables = {STUDIES: [(1, 1, "", None, None), (2, 1, "lab", "s", None)]}
    profile = report("column_profile", tables)
    assert [row[1:] for row in profile if row[0] == "studies"] == [
        ("available", 2, 2, 0, False, False),
        ("id", 2, 0, 2, True, False),
        ("org_id", 2, 0, 1, True, False),
        ("org_name", 2, 0, 2, True, False),
        ("study_name", 2, 1, 1, True, True),
    ]
    assert (
        len(profile) == 27 and ("study_access", "id", 0, 0, 0, True, False) in profile
    )


def test_versions_are_ranked_by_id_within_known_studies(report):
    tables = {
        STUDIES: [study(1), study(2)],
        VERSIONS: [version(9, 1), version(2, 1, True, True, False), version(5, 99)],
    }
    assert report("version_status", tables) == [
        (3, "lab", 1, "s1", True, 2, 2, False, True, True),
        (3, "lab", 1, "s1", True, 9, 1, None, None, None),
    ]


def test_fallback_reason_reflects_latest_version_state(report):
    latest_version_flags = [
        {"loaded": True},
        {"loads": False},
        {},
        {},
        {"valid": False},
    ]
    tables = {
        STUDIES: [
            study(n, available=None if n in (2, 3) else True) for n in range(1, 7)
        ],
        VERSIONS: [version(n, n, True) for n in range(1, 7)]
        + [
            version(10 + n, n, **flags)
            for n, flags in enumerate(latest_version_flags, start=1)
        ],
    }
    assert report("fallback_versions", tables) == [
        (1, 1, "lab", "s1", 11, "loaded_too"),
        (2, 2, "lab", "s2", 12, "import_failed"),
        (3, 3, "lab", "s3", 13, "study_unavailable"),
        (4, 4, "lab", "s4", 14, "awaiting_validation"),
        (5, 5, "lab", "s5", 15, "awaiting_import"),
    ]


def test_loaded_files_uses_latest_loaded_version_and_keeps_dangling_references(report):
    tables = stored(b"") | {
        STUDIES: [study(1)],
        VERSIONS: [
            version(1, 1, True),
            version(2, 1, True),
            version(3, 1),
            version(4, 99, True),
        ],
        VERSION_FILES: make_version_file_rows(
            v1={"old": 1}, v2={"a": 1, "b": 9}, v3={"new": 1}, v4={"x": 1}
        ),
    }
    assert report("loaded_files", tables) == [
        (1, "lab", "s1", 2, "a", 1, "h1", "p1"),
        (1, "lab", "s1", 2, "b", 9, None, None),
    ]
