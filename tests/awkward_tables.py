"""Generate a small random set of input tables with a high rate of edge cases.

All names, emails and deliberately malformed file bodies are synthetic test data.
"""

from random import Random

from shelfmark import schemas
from tests.helpers import (
    block_hash,
    timestamp_for_day,
    fingerprint,
    get_stored_path,
    meta,
)

NULLABLE_BOOLEANS = (True, False, None)
ORGS = ("lab", "Lab", "lab ", 'R&D "joint"', "étude")
STUDY_NAMES = ("a", "A", "b c", "access.txt", "研究", "q'uote\\", "line\nbreak", "z")
IDENTIFIERS = (
    "x",
    "x_1",
    "x-1",
    "X_1",
    "x_10",
    "x%",
    "a.b",
    "a+b",
    "a\\b",
    "é_ß",
    "😀_1",
    "__",
)
EMAILS = (
    "a@x.org",
    "A@x.org",
    "b+c@x-y.org",
    "d@x.org.",
    "admin1@portal.example",
    "e@x.org",
)
BAD_EMAILS = ("", " a@x.org", "a@x.org\n", "no-at", "a@x", "é@x.org")

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
DATA_PATHS = (
    "",
    "d.txt",
    "D.txt",
    "d.txt/x",
    "my_access.txt",
    "Access.txt",
    "～",
    "😀",
)
META_PATHS = ("meta_study.txt", "META/b.txt", "a/Metadata", "study.txt")
ACCESS_PATHS = ("access.txt", "sub/access.txt")

META_BODIES = (
    *(meta(identifier) for identifier in IDENTIFIERS),
    meta("\N{NO-BREAK SPACE}padded\t:later:colons"),
    meta("first") + b"cancer_study_identifier:last\r",
    meta("first") + b"cancer_study_identifier",
    meta(" "),
    "\N{BYTE ORDER MARK}".encode() + meta("marked"),
    meta("undecodable") + b"\xff",
    b"cancer_study_identifier: lonely\n type_of_cancer: indented\n:\n::x\nno colon\n",
    b"type_of_cancer\rcancer_study_identifier_2: no\rcancer_study_identifier:cr",
)
ACCESS_BODIES = (
    b"",
    b"\r\n\r\n",
    b"a@x.org",
    b"a@x.org\rA@x.org\r\na@x.org\n",
    "\N{IDEOGRAPHIC SPACE}b+c@x-y.org\N{NO-BREAK SPACE}\nadmin1@portal.example\n".encode(),
    b"d@x.org.\ne@x.org\n",
    b"a@x.org\n \n",
    "a@x.org\N{LINE SEPARATOR}e@x.org".encode(),
    "\N{BYTE ORDER MARK}a@x.org\n".encode(),
    b"e@x.org\nnot an email\n",
    b"a@x.org\n\xed\xa0\x80",
)
LICENCE = b"the same licence everywhere"
DATA_BODIES = tuple(f"table {i}".encode() for i in range(150))
ALL_BODIES = (*META_BODIES, *ACCESS_BODIES, LICENCE, *DATA_BODIES)

STATUS_CODES = (0, 0, 3, 1, 1, 2, 7, -9, None)
TIMES = (
    None,
    -1,
    0,
    86_399,
    86_400,
    1_710_037_800,
    1_710_037_800,
    253_402_300_799,
    2**40,
)
OUTPUT_LINES = (
    "INFO: -: run 12 begins",
    "WARNING: a:b.txt: row 3 of 45: odd",
    "WARNING: : ",
    "ERROR: d.txt: sample S17 is unknown",
    "ERROR: d.txt: value ٣ is not a number",
    "ERROR: no second colon",
    "error: d.txt: lower case",
    "  in step 8",
    "",
)


def generate_edge_case_tables(seed: int) -> dict[schemas.Table, list[tuple]]:
    """Generate all twelve input tables, guaranteeing only key and required-column constraints."""
    rng = Random(seed)
    file_ids = {body: 2**33 + 3 * i for i, body in enumerate(ALL_BODIES)}
    study_keys = [(org, study) for org in ORGS for study in STUDY_NAMES]
    study_key_by_id = {
        5 * n + 1: key for n, key in enumerate(rng.sample(study_keys[:-8], 26))
    }
    study_ids = [*study_key_by_id, *[min(study_key_by_id)] * 10, 7000]

    versions, version_files, history = [], [], {}
    for version_id in sorted(rng.sample(range(2**40, 2**40 + 400), 110)):
        study_id = rng.choice(study_ids)
        snapshots = history.setdefault(study_key_by_id.get(study_id), [])
        files = _mutate_files(rng, snapshots[-1] if snapshots else {})
        snapshots.append(files)
        stored_fingerprint = fingerprint(files) if rng.random() < 0.9 else "stale"
        flags = [
            rng.choice(choices)
            for choices in (
                NULLABLE_BOOLEANS,
                (*NULLABLE_BOOLEANS, None),
                NULLABLE_BOOLEANS,
            )
        ]
        if rng.random() < 0.95:
            versions.append((version_id, study_id, stored_fingerprint, *flags))
        for path, body in files.items():
            version_files.append(
                (version_id, file_ids[body], path, _random_nullable_time(rng))
            )

    catalogued = [body for body in ALL_BODIES if rng.random() < 0.85]
    stored_paths = {
        b: get_stored_path(b) if rng.random() < 0.8 else f"/old/{block_hash(b)}"
        for b in catalogued
    }
    version_ids = [row[0] for row in versions]
    return {
        schemas.LISTING: _generate_listing(rng, study_keys, history),
        schemas.BODIES: _generate_bodies(rng, stored_paths),
        schemas.FILES: [
            (file_ids[body], block_hash(body), stored_paths[body])
            for body in catalogued
        ],
        schemas.STUDIES: [
            (
                study_id,
                10 * ORGS.index(org),
                org,
                study,
                rng.choice((True, True, *NULLABLE_BOOLEANS)),
            )
            for study_id, (org, study) in study_key_by_id.items()
        ],
        schemas.VERSIONS: versions,
        schemas.VERSION_FILES: version_files,
        schemas.ACCESS_LOG: [
            (2 * n, rng.choice(study_ids), file_ids[rng.choice(ACCESS_BODIES)])
            for n in range(60)
        ],
        schemas.OUTCOMES: _generate_outcomes(
            rng, [*version_ids, *version_ids[:1] * 20, 2**41]
        ),
        **_generate_portal_tables(rng),
    }


def _random_nullable_time(rng: Random):
    return rng.choice((None, timestamp_for_day(0), timestamp_for_day(-200)))


def _mutate_files(rng: Random, files: dict[str, bytes]) -> dict[str, bytes]:
    """Return the next snapshot of a study folder, with files randomly added, changed or removed."""
    if rng.random() < 0.05:
        return {}
    mutated = {path: body for path, body in files.items() if rng.random() < 0.85}
    for paths, bodies in (
        (DATA_PATHS, DATA_BODIES[:120]),
        (META_PATHS, META_BODIES),
        (ACCESS_PATHS, ACCESS_BODIES),
        (("LICENCE", "copy/LICENCE"), (LICENCE,)),
    ):
        if rng.random() < 0.65:
            mutated[rng.choice(paths)] = rng.choice(bodies)
    return mutated


def _generate_listing(
    rng: Random, study_keys: list[tuple], history: dict
) -> list[tuple]:
    listing = []
    for poll in range(3):
        missing_org = rng.choice(ORGS[:-1])
        entries = [
            ("file", path, LICENCE)
            for path in ("", "/", "/x", "/x/", "//x/y", "/x//y", "x/y/z")
        ]
        entries += [
            ("folder", "/only/folders", None),
            ("deleted", "/lab/a/d.txt", DATA_BODIES[-1]),
        ]
        for org, study in study_keys:
            if org == missing_org or rng.random() < 0.2:
                continue
            files = rng.choice(history.get((org, study), [{}])[-2:])
            if rng.random() < 0.5:
                files = _mutate_files(rng, files)
                history.setdefault((org, study), []).append(files)
            for path, body in files.items():
                path_variants = [
                    f"/{org}/{study}/{path}",
                    *([] if path else [f"/{org}/{study}"]),
                ]
                entries += [("file", variant, body) for variant in path_variants]
                if rng.random() < 0.12:
                    entries.append(
                        ("file", path_variants[0], rng.choice((body, None, LICENCE)))
                    )
        rng.shuffle(entries)
        # Later polls get lower entry ids, so the code under test cannot rely on id order.
        for entry_id, (kind, path, body) in enumerate(
            entries, start=(5 - poll) * 10**12
        ):
            size = rng.choice((None, 0, rng.randrange(10**10)))
            digest = None if body is None else block_hash(body)
            row = (
                entry_id,
                timestamp_for_day(poll),
                kind,
                path,
                digest,
                _random_nullable_time(rng),
                size,
            )
            listing += [row] * rng.choice((1, 1, 1, 2))
    rng.shuffle(listing)
    return listing


def _generate_bodies(rng: Random, stored_paths: dict[bytes, str]) -> list[tuple]:
    body_by_path = {"/importer/files/stray.tmp": b"\x00\xff"}
    for body in ALL_BODIES:
        for path in (
            get_stored_path(body),
            stored_paths.get(body, f"/elsewhere/{block_hash(body)}"),
        ):
            if rng.random() < 0.8:
                body_by_path[path] = body if rng.random() < 0.93 else body + b"\n"
    return list(body_by_path.items())


def _generate_outcomes(rng: Random, version_ids: list[int]) -> list[tuple]:
    outcomes = []
    for kind, count in (("validation", 260), ("import", 200), ("Import", 10)):
        for outcome_id in rng.sample(range(1000), count):
            text = rng.choice(("\n", "\r", "\r\n")).join(rng.choices(OUTPUT_LINES, k=4))
            result = rng.choice(STATUS_CODES), rng.choice((text, text, None))
            outcomes.append(
                (outcome_id, kind, rng.choice(version_ids), *result, rng.choice(TIMES))
            )
    return outcomes


def _generate_portal_tables(rng: Random) -> dict[schemas.Table, list[tuple]]:
    emails = [*EMAILS, *BAD_EMAILS, *(f"p{i}@x.org" for i in range(12))]
    cells = (
        None,
        "",
        "Ann",
        " Bo ",
        'say "hi", \\',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#x",
        "Žé😀",
    )
    answers = (None, "Yes", "Yes", "yes", "Yes ", "")
    authorities = [f"portal:{identifier.upper()}" for identifier in IDENTIFIERS]
    authorities += [
        "portal:x_1",
        "other:X_1",
        "portal:AXB",
        "portal:😀😀1",
        "portal:X\n1",
        "",
    ]
    return {
        schemas.SHEET: [
            (
                3 * i,
                _random_nullable_time(rng),
                *rng.choices(cells, k=2),
                rng.choice((None, *emails[:-4])),
                rng.choice(cells),
                *rng.choices(answers, k=2),
            )
            for i in rng.sample(range(60), 60)
        ],
        schemas.USERS: [
            (email, rng.choice((None, " ", "Ann Ann")), rng.choice(NULLABLE_BOOLEANS))
            for email in rng.sample(emails, 18)
        ],
        schemas.GRANTS: [
            (rng.choice((*EMAILS, *emails)), rng.choice(authorities))
            for _ in range(120)
        ],
        schemas.PORTAL_STUDIES: [
            (identifier, rng.choice(("PUBLIC", "PUBLIC", "public", "PUBLIC ", None)))
            for identifier in (None, None, " x", *IDENTIFIERS[:-2], "x")
        ],
    }
