"""End-to-end pipeline and CLI tests, from a directory tree to grants, with fake users and tools."""

import json
from dataclasses import replace
from pathlib import Path
from threading import Event

import pytest

from shelfmark import schemas
from shelfmark.cli import main
from shelfmark.operators.dashboards import with_headings
from shelfmark.queries.dashboards import TOP_LEVEL_DASHBOARD_SQL, top_level_page
from shelfmark.queries.loading import ACTIVE_VERSION_SQL
from shelfmark.queries.portal import (
    AUTH_SYNC_SQL,
    PORTAL_ACCESS_AUDIT_SQL,
    PORTAL_STUDY_RECONCILE_SQL,
    REVOKE_STUDIES_SQL,
)
from shelfmark.sources.tables import TableFolder
from tests.helpers import rows, run_sql

CONFIG = """
root = "{base}/site"
share = "{base}/share"
sheet = "{base}/sheet.csv"

[settings]
admins = ["root@x.org"]
allowed_orgs = ["lab"]

[sheet_layout]
name = ["First Name", "Last Name"]
email = "Email"
enabled = "Approved"
mark = ""

[tools]
validator = ["sh", "-c", 'cat "$0/data.txt" > "$1"', "{{folder}}", "{{report}}"]
importer = ["grep", "good", "{{folder}}/data.txt"]
remover = ["cp", "{{meta_file}}", "{base}/removed.txt"]
"""


def write_files(folder: Path, files: dict[str, bytes]) -> None:
    for path, body in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(body)


@pytest.fixture
def taken_over(site, table_folders, tmp_path) -> tuple[str, str]:
    """Initialise a site from the edge-case tables and return its config path and table folder."""
    folder = table_folders["awkward"]
    config_path = tmp_path / "site.toml"
    config_path.write_text(f'root = "{site.root}"\ntables = "{folder}"')
    assert main(["init", str(config_path), "--from-tables", folder]) == 0
    return str(config_path), folder


def test_cli_audit_reconcile_and_dump(spark, taken_over, tmp_path):
    config_path, folder = taken_over
    audit_path = str(tmp_path / "audit")
    dump_path = str(tmp_path / "dump")
    assert (
        main(["audit", config_path, "--output", audit_path])
        == main(["dump", config_path, dump_path])
        == 0
    )
    assert rows(spark.read.parquet(audit_path)) == rows(
        run_sql(folder, PORTAL_ACCESS_AUDIT_SQL)
    )
    assert main(["reconcile", config_path, "--output", f"{audit_path} of studies"]) == 0
    reconciled_df = spark.read.parquet(f"{audit_path} of studies")
    assert rows(reconciled_df) == rows(run_sql(folder, PORTAL_STUDY_RECONCILE_SQL))
    dumped_tables = TableFolder(spark, dump_path)
    source_tables = TableFolder(spark, folder)
    for table in schemas.CATALOG_TABLES + schemas.PORTAL_TABLES:
        assert rows(dumped_tables.read(table)) == rows(source_tables.read(table))


def test_cli_maintenance_on_site_initialised_from_tables(
    site, taken_over, tmp_path, capsys
):
    config_path, folder = taken_over
    assert main(["check", config_path]) == 1
    assert "foreign_key" in capsys.readouterr().out

    overview_path = str(tmp_path / "overview")
    assert (
        main(
            [
                "sql",
                config_path,
                "SELECT * FROM top_level_dashboard",
                "--output",
                overview_path,
            ]
        )
        == 0
    )
    assert rows(site.spark.read.parquet(overview_path)) == rows(
        run_sql(folder, TOP_LEVEL_DASHBOARD_SQL)
    )

    assert main(["revoke", config_path, "--org", "no such organisation"]) == 0
    assert rows(site.state.read(schemas.GRANTS)) == rows(
        run_sql(folder, "FROM portal_authorities")
    )
    assert main(["repair", config_path]) == main(["revoke", config_path]) == 0
    snapshot = site.state.snapshot()
    active_version_ids = rows(run_sql(folder, ACTIVE_VERSION_SQL), "study_version_id")
    assert (
        rows(snapshot.versions.filter("currently_loaded"), "id") == active_version_ids
    )
    revoked_sql = (
        f"SELECT authority FROM ({REVOKE_STUDIES_SQL}) WHERE action = 'revoked'"
    )
    remaining_grants = run_sql(
        folder, f"FROM portal_authorities WHERE authority NOT IN ({revoked_sql})"
    )
    assert rows(snapshot.grants) == rows(remaining_grants)

    assert main(["compact", config_path]) == 0
    compacted = site.state.snapshot()
    assert (
        len(compacted.folders(schemas.VERSIONS))
        == 1
        < len(snapshot.folders(schemas.VERSIONS))
    )
    assert rows(compacted.versions) == rows(snapshot.versions)


@pytest.mark.parametrize(
    "text, complaint",
    [
        ('share = "/s"', "root"),
        ('root = "/r"', "either 'share' or 'tables'"),
        ('root = "/r"\nshare = "/s"\n[settings]\nadmin = []', "admin"),
        ("root =", "Invalid value"),
    ],
)
def test_invalid_config_exits_with_error_message(tmp_path, capsys, text, complaint):
    (tmp_path / "site.toml").write_text(text)
    with pytest.raises(SystemExit):
        main(["refresh", str(tmp_path / "site.toml")])
    assert complaint in capsys.readouterr().err.partition("site.toml: ")[2]


def test_cli_query_writes_result_to_parquet(spark, table_folders, tmp_path):
    folder = table_folders["sample"]
    output_path = str(tmp_path / "page")
    assert main(["query", "top_level_page", folder, "--output", output_path]) == 0
    page_df = spark.read.parquet(output_path)
    assert rows(page_df) == rows(top_level_page(spark, folder))
    assert with_headings(page_df).columns[1:3] == ["Study", "Current Version Loaded"]
