"""Tests for staging folders and running external tools on them, using shell scripts as stubs."""

from dataclasses import replace

import pytest

from shelfmark import schemas
from shelfmark.distributed.tasks import map_rows
from shelfmark.plans.tools import StudyTools
from shelfmark.sources.content import TableContent
from tests.helpers import make_df, rows

LINK_SCHEMA = "study_version_id long, file_path string, stored_path string"


def make_shell_command(script: str, *arguments: str) -> list[str]:
    return ["sh", "-c", script, "tool", *arguments]


@pytest.fixture
def tools(tmp_path):
    return StudyTools(
        validator=make_shell_command(
            'cat "$1"/*/* && echo report > "$2" && exit 3', "{folder}", "{report}"
        ),
        importer=make_shell_command('echo loading >&2; test ! -e "$1/bad"', "{folder}"),
        remover=["tail", "-n1", "{meta_file}"],
        work_dir=str(tmp_path / "work dir"),
    )


def run_validation(spark, tools, links, times: int = 1):
    bodies_df = make_df(spark, schemas.BODIES, [("/p/1", b"one "), ("../2", b"\xff")])
    manifest_df = make_df(spark, LINK_SCHEMA, links)
    staged = tools.stage(manifest_df, TableContent(bodies_df))
    versions_df = manifest_df.select("study_version_id").distinct()
    return [tools.run("validation", versions_df, staged) for _ in range(times)][-1]


def test_tool_reads_staged_version_and_output_is_captured(spark, tools):
    links = [
        (1, "d/a", "/p/1"),
        (1, "d/b; $(x)", "/p/1"),
        (1, "e/c", "../2"),
        (2, "d/a", None),
    ]
    runs = rows(
        run_validation(spark, tools, links),
        "study_version_id",
        "status_code",
        "report",
        "tool_output",
    )
    assert runs[0] == (1, 3, "report\n", "one one \N{REPLACEMENT CHARACTER}")
    assert runs[1][:3] == (2, 1, None)


def test_invalid_path_fails_only_affected_version(spark, tools, tmp_path):
    paths = [
        ["../../../../escaped"],
        [""],
        ["d", "d/a"],
        ["d/" + "x" * 300],
        ["d/\0"],
        ["d/a"],
    ]
    links = [
        (n, path, "/p/1")
        for n, version_paths in enumerate(paths)
        for path in version_paths
    ]
    runs = rows(
        run_validation(spark, tools, links),
        "study_version_id",
        "status_code",
        "tool_output",
    )
    assert [status_code for _, status_code, _ in runs] == [None] * 5 + [3]
    assert all("cannot be staged" in output for _, _, output in runs[:5])
    assert not list(tmp_path.parent.glob("**/escaped"))


def test_task_retry_does_not_rerun_tool(spark, tools, tmp_path):
    counting_tools = replace(
        tools,
        validator=make_shell_command('echo started >> "$1"', str(tmp_path / "starts")),
    )
    assert rows(
        run_validation(spark, counting_tools, [(1, "a", "/p/1")], times=2),
        "status_code",
    ) == [(0,)]
    assert (tmp_path / "starts").read_text() == "started\n"


def test_tool_is_killed_on_timeout(spark, tools):
    hanging_tools = replace(
        tools,
        validator=make_shell_command("echo begun; sleep 60 | cat"),
        timeout_seconds=1,
    )
    runs_df = run_validation(spark, hanging_tools, [(1, "a", "/p/1")])
    [(status_code, output)] = rows(runs_df, "status_code", "tool_output")
    assert (
        status_code == -9 and output.startswith("begun") and "stopped after" in output
    )


def test_missing_executable_fails_job_instead_of_study(spark, tools):
    with pytest.raises(Exception, match="FileNotFoundError"):
        run_validation(
            spark, replace(tools, validator=["/no/such/tool"]), [(1, "a", "/p/1")]
        )


def test_staging_limits_partitions_per_version(spark, tools, monkeypatch):
    partition_assignments = []

    def map_rows_spy(links_df, task, schema):
        partition_assignments.append(
            links_df.selectExpr("study_version_id", "spark_partition_id()").collect()
        )
        return map_rows(links_df, task, schema)

    monkeypatch.setattr("shelfmark.plans.tools.map_rows", map_rows_spy)
    links = [
        (version_id, f"d/{n}", "/p/1") for version_id in range(40) for n in range(10)
    ]
    bodies_df = make_df(spark, schemas.BODIES, [("/p/1", b"one")])
    tools.stage(make_df(spark, LINK_SCHEMA, links), TableContent(bodies_df))
    assert len(set(partition_assignments[0])) < 40 + len(
        {partition_id for _, partition_id in partition_assignments[0]}
    )
