"""Tests for migrating a catalogue from a dump. The dumps and their defects are synthetic."""

from datetime import UTC, datetime
from itertools import product

import pytest

from shelfmark import schemas
from shelfmark.cli import main
from shelfmark.errors import IntegrityError, RunAbortedError
from shelfmark.plans.migrate import migrate, build_version_inventory
from shelfmark.plans.site import Site
from shelfmark.sources.dumps import DumpReader
from tests.helpers import populate_site, rows
from tests.test_catalog_sync import sync_poll

LOG_CSV_HEADER = "id,study_version_id,status_code,success,output,time_added"
DUMP = {
    "files": ["id,content_hash,path", '7,h,"/old/a,b"', "8,i,/old/c"],
    "orgs": ["id,org_name", "1,lab", "5, without studies", '6,""'],
    "studies": ["id,org_id,study_name,available", "1,1,s,1", "2,3,stray,"],
    "study_versions": [
        "id,study_id,aggregate_hash,passes_validation,loads_successfully,currently_loaded",
        "10,1,a,1,0,",
        "11,4,b,,,1",
    ],
    # The first timestamp falls in a DST gap in the test session's time zone.
    "study_version_files": [
        "study_version_id,file_id,file_path,file_modified_date",
        '10,7,"",2024-03-10 02:30:00',
        "10,9,lost,",
    ],
    "study_access": ["id,study_id,file_id", "3,4,7"],
    "study_version_validation": [
        LOG_CSV_HEADER,
        '1,10,3,1,"say ""é""\r\n\\n",5',
        '2,9000000000,,0,"",',
    ],
    "study_version_import": [LOG_CSV_HEADER, "1,11,-9,0,,6"],
}


@pytest.fixture
def dump_of(spark, tmp_path):
    def write_dump(line_ending: str = "\n", **overrides: list[str]) -> DumpReader:
        for name, lines in (DUMP | overrides).items():
            (tmp_path / f"{name}.csv").write_bytes(
                "".join(line + line_ending for line in lines).encode()
            )
        return DumpReader(spark, tmp_path)

    return write_dump


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_migration_preserves_all_rows_and_reports_foreign_key_violations(
    site, dump_of, line_end
):
    violations_df = migrate(site, dump_of(line_end))
    snapshot = site.state.snapshot()
    modified_at = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    assert rows(snapshot.files) == [(7, "h", "/old/a,b"), (8, "i", "/old/c")]
    assert rows(snapshot.read(schemas.MIGRATED_ORGS)) == [
        (1, "lab"),
        (5, " without studies"),
        (6, ""),
    ]
    assert rows(snapshot.studies) == [
        (1, 1, "lab", "s", True),
        (2, 3, None, "stray", None),
    ]
    assert rows(snapshot.version_files) == [
        (10, 7, "", modified_at),
        (10, 9, "lost", None),
    ]
    assert rows(snapshot.outcomes) == [
        (1, "import", 11, -9, None, 6),
        (1, "validation", 10, 3, 'say "é"\r\n\\n', 5),
        (2, "validation", 9_000_000_000, None, "", None),
    ]
    assert rows(
        violations_df.filter("rule = 'foreign_key'"), "table_name", "value_1"
    ) == [
        ("studies", "3"),
        ("study_access", "4"),
        ("study_version_files", "9"),
        ("study_versions", "4"),
        ("version_outcomes", "9000000000"),
    ]
    assert rows(build_version_inventory(snapshot)) == [
        (10, True, False, None, "lab", "s", 2, 1, modified_at, 0, 1, 0, 12),
        (11, None, None, True, None, None, 0, 0, None, 1, 0, 1, None),
    ]


def test_sync_continues_id_sequences_and_migration_is_idempotent(
    spark, site, dump_of, tmp_path
):
    migrate(site, dump_of())
    sync_poll(site, 1, {"/lab/s/a": b"1", "/new/s/a": b"1"})
    synced = site.state.snapshot()
    assert rows(synced.versions, "id", "study_id")[2:] == [
        (9_000_000_001, 1),
        (9_000_000_002, 5),
    ]
    assert rows(synced.studies.filter("org_name = 'new'"), "org_id") == [(7,)]

    migrate(site, dump_of())
    with pytest.raises(RunAbortedError, match="has a catalogue"):
        migrate(site, DumpReader(spark, tmp_path / "another"))
    assert site.state.snapshot().number == synced.number


def test_duplicate_id_aborts_migration_and_commits_only_violations(site, dump_of):
    with pytest.raises(
        IntegrityError, match="orgs repeats ids; studies has 3 rows instead of 2"
    ):
        migrate(site, dump_of(orgs=[*DUMP["orgs"], "1,twin"]))
    assert list(site.state.snapshot().tables) == [schemas.VIOLATIONS.name]


@pytest.mark.parametrize(
    "lines",
    [
        ["id,file_id,study_id", "1,2,3"],
        ["id,study_id,file_id", "1,2"],
        ["id,study_id,file_id", "1,x,3"],
    ],
    ids=["swapped headings", "short row", "no number"],
)
def test_malformed_dump_raises_instead_of_returning_nulls(dump_of, lines):
    with pytest.raises(Exception, match="study_access"):
        dump_of(study_access=lines).read(schemas.ACCESS_LOG).collect()


def test_arbitrary_text_round_trips_through_dump_and_migration(spark, site, tmp_path):
    fragments = ["", '"', ",", "\r", "\n", " ", "\\", "\0", "#", "\ufeff", "null", "😀"]
    texts = [None, "x" * 100_000, *map("".join, product(fragments, repeat=3))]
    tables = {
        schemas.FILES: [(n, f"h{n}", text) for n, text in enumerate(texts)],
        schemas.OUTCOMES: [
            (n, "import", 1, 0, text, None) for n, text in enumerate(texts)
        ],
    }
    populate_site(site, tables)
    for name, command in (("site", ["dump", "--csv"]), ("copy", ["migrate"])):
        config_path = tmp_path / f"{name}.toml"
        config_path.write_text(f'root = "{tmp_path / name}"\ntables = "{tmp_path}"')
        assert main([*command, str(config_path), str(tmp_path / "dump")]) == 0
    migrated = Site(spark, tmp_path / "copy").state.snapshot()
    assert {table: rows(migrated.read(table)) for table in tables} == tables
