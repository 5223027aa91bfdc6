"""Tests for portal/catalogue study reconciliation, with hand-computed results and fake emails."""

from shelfmark import schemas
from shelfmark.queries.portal import portal_study_reconcile
from tests.helpers import (
    block_hash,
    make_body_rows,
    get_stored_path,
    meta,
    rows,
    write_tables,
)

# (available, versions) per study. Versions are (identifier, loaded) pairs, oldest first.
STUDIES = [
    (True, [("renamed_away", True), ("fine", True), ("never_loaded", False)]),
    (False, [("Fine", True)]),
    (None, [("straße", True)]),
    (False, [("gone", True)]),
    (False, [("GONE", True)]),
    (False, [("a_b", True)]),
    (True, [("", True)]),
    (True, [("only_old", None)]),
]


def test_reconcile_statuses_with_case_folding_and_duplicate_rows(spark, tmp_path):
    versions = [
        (n, *version)
        for n, (_, study_versions) in enumerate(STUDIES)
        for version in study_versions
    ]
    versions += [(99, "of_no_study", True)]
    bodies = [meta(identifier) for _, identifier, _ in versions] + [
        meta("of_no_version")
    ]
    portal_identifiers = (
        "fine FINE fine STRASSE gone a-b renamed_away of_no_study of_no_version".split()
    )
    grants = [("p@x.org", "portal:FINE")] * 2 + [("P@x.org", "portal:FINE")]
    grants += [
        ("q@x.org", name)
        for name in "portal:fine other:FINE portal:A_B portal:Z".split()
    ]
    tables = {
        schemas.STUDIES: [
            (n, 1, "lab", f"s{n}", available)
            for n, (available, _) in enumerate(STUDIES)
        ],
        schemas.VERSIONS: [
            (n, v[0], f"h{n}", True, True, v[2]) for n, v in enumerate(versions)
        ],
        schemas.VERSION_FILES: [
            (n, n, "meta_study.txt", None) for n in range(len(bodies))
        ],
        schemas.FILES: [
            (n, block_hash(body), get_stored_path(body))
            for n, body in enumerate(bodies)
        ],
        schemas.BODIES: make_body_rows(bodies),
        schemas.PORTAL_STUDIES: [
            (name, None) for name in (*portal_identifiers, " fine", None)
        ],
        schemas.GRANTS: grants,
    }
    assert rows(portal_study_reconcile(spark, write_tables(tmp_path, tables))) == [
        (" FINE", 1, 0, 0, "foreign"),
        ("A-B", 1, 0, 0, "foreign"),
        ("A_B", 0, 1, 1, "missing"),
        ("FINE", 3, 2, 2, "ok"),
        ("GONE", 1, 2, 0, "withdrawn"),
        ("OF_NO_STUDY", 1, 0, 0, "left_behind"),
        ("OF_NO_VERSION", 1, 0, 0, "foreign"),
        ("RENAMED_AWAY", 1, 0, 0, "left_behind"),
        ("STRASSE", 1, 1, 0, "ok"),
    ]
