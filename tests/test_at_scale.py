"""Test large-table code paths and query plans by forcing them on small tables."""

import re

import pytest

from shelfmark.distributed import joins, sizes
from shelfmark.workspace import materialize
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import assert_same_table, get_final_plan, run_sql, write_tables
from tests.test_queries import QUERIES, SQL_BY_QUERY


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tables"), generate_edge_case_tables(seed=3)
    )


@pytest.mark.parametrize(
    "name",
    [
        "access_changes",
        "catalog_sync",
        "download_files",
        "failure_streaks",
        "file_history",
        "files_by_hashes",
        "import_ladder",
        "listing_changes",
        "listing_rejects",
        "missing_grants",
        "register_access",
        "revoke_studies",
        "study_import",
        "study_validation",
        "time_to_load",
        "uncatalogued_bodies",
        "user_sync",
        "validation_vs_import",
        "version_diff",
        "version_hash_audit",
        "version_status",
    ],
)
def test_results_match_sql_with_low_broadcast_threshold(
    spark, folder, name, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 20)
    assert_same_table(
        QUERIES[name](spark, folder).toArrow(), run_sql(folder, SQL_BY_QUERY[name])
    )


@pytest.mark.usefixtures("losing_executors")
@pytest.mark.parametrize(
    "name", ["catalog_sync", "files_by_hashes", "version_hash_audit"]
)
def test_results_are_unchanged_after_executor_loss(spark, folder, name):
    assert_same_table(
        QUERIES[name](spark, folder).toArrow(), run_sql(folder, SQL_BY_QUERY[name])
    )


@pytest.fixture
def plans_of(spark, folder, monkeypatch):
    """Provide a function returning the plans of a query's materialized join steps and final result."""
    plans = []

    def record_and_materialize(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    def collect_plans(name: str) -> str:
        plans.append(get_final_plan(QUERIES[name](spark, folder)))
        return "\n".join(plans)

    monkeypatch.setattr(sizes, "materialize", record_and_materialize)
    return collect_plans


@pytest.mark.parametrize(
    "name, hashings",
    [
        ("block_digests", 1),
        ("fetch_plan", 1),
        ("uncatalogued_bodies", 1),
        ("verify_files", 1),
        ("version_contents", 0),
        ("version_meta_file", 0),
    ],
)
def test_bodies_are_scanned_once_and_hashed_only_if_needed(plans_of, name, hashings):
    plan = plans_of(name)
    assert len(re.findall(r"FileScan parquet \[[^]]*body#", plan)) == 1
    assert plan.count("sha2(substring(body") == hashings


@pytest.mark.parametrize(
    "name",
    [
        "access_file_validity",
        "allowed_emails",
        "fetch_plan",
        "meta_entries",
        "version_meta_file",
    ],
)
def test_bodies_are_filtered_by_path_before_processing_and_never_shuffled(
    spark, folder, name
):
    result = QUERIES[name](spark, folder)
    plan = get_final_plan(result).splitlines()
    body_scan_pattern = re.compile(r"FileScan parquet \[[^]]*body#")
    (scan_idx,) = [n for n, line in enumerate(plan) if body_scan_pattern.search(line)]
    join_idx = max(n for n in range(scan_idx) if "Join" in plan[n])
    assert "BroadcastHashJoin [stored_path" in plan[join_idx]
    assert not any(
        "body#" in line or "Exchange" in line for line in plan[join_idx + 1 : scan_idx]
    )
    formatted_plan = spark._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    assert not re.search(r"Exchange\nInput .*body#", formatted_plan)


def test_latest_poll_filter_is_pushed_down(spark, folder, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(QUERIES["duplicate_content"](spark, folder))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(polled_at", plan)
    assert "server_modified" not in plan


def test_dashboards_prune_tool_output_and_avoid_window_functions(spark, folder):
    for name in ("top_level_dashboard", "second_level_dashboard"):
        plan = get_final_plan(QUERIES[name](spark, folder))
        assert "tool_output" not in plan and "Window" not in plan
