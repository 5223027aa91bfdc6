"""Test sketches against exact counts, clusters against known causes and the model on held-out rows.

The tool output in these tests is synthetic.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random
from statistics import fmean

import pytest

from shelfmark.operators.messages import failure_causes
from shelfmark.queries import listing, outcomes
from shelfmark.schemas import LISTING, OUTCOMES, VERSION_FILES, VERSIONS
from tests.helpers import timestamp_for_day, make_df, rows, run_sql, write_tables


@pytest.fixture(params=["sample", "awkward", "empty", "large"])
def listing_folder(request, table_folders, tmp_path):
    """Return a standard table folder, or one with a listing too large for sketches to be exact."""
    if request.param != "large":
        return table_folders[request.param]
    rng = Random(4)
    entries = [
        (
            n,
            timestamp_for_day(0),
            "file",
            f"/{org}/s/{n}",
            str(n % 70_000),
            None,
            int(rng.paretovariate(0.5)),
        )
        for n, org in enumerate(rng.choices("aaaabc", k=120_000))
    ]
    return write_tables(tmp_path, {LISTING: entries})


def test_approx_distinct_counts_are_within_tolerance(spark, listing_folder):
    exact_counts = run_sql(
        listing_folder,
        f"""SELECT org_name, count(*), count(DISTINCT content_hash), count(DISTINCT path_display)
            FROM ({listing.FILE_ENTRIES_SQL}) GROUP BY ROLLUP (org_name)""",
    )
    estimates = rows(listing.approx_org_content(spark, listing_folder))
    for estimate, expected in zip(estimates, rows(exact_counts), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03, abs=1)


def test_approx_size_quantiles_are_within_rank_tolerance(spark, listing_folder):
    sizes_by_org = defaultdict(list)
    listed_files = run_sql(
        listing_folder, f"FROM ({listing.LISTED_FILES_SQL}) WHERE size_bytes NOTNULL"
    )
    for org, size in rows(listed_files, "org_name", "size_bytes"):
        sizes_by_org[org].append(size)
    estimates = rows(listing.approx_size_quantiles(spark, listing_folder))
    assert [row[:3] for row in estimates] == [
        (org, len(sizes), sizes[-1]) for org, sizes in sizes_by_org.items()
    ]
    for org, count, _, *quantiles in estimates:
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sizes_by_org[org], size) + 1
            max_rank = bisect_right(sizes_by_org[org], size)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_failure_clustering_recovers_known_causes(spark):
    rng = Random(9)
    message_factories = {
        "sample # is declared twice": lambda: f"sample S{rng.randrange(999)} is declared twice",
        "cannot read #": lambda: f"cannot read '{rng.choice(['n/a', 'two words', ''])}'",
        "column # is not allowed": lambda: f"column {rng.choice('ABCDE')} is not allowed",
        "header row is missing": lambda: "header row is missing",
        "header row is repeated": lambda: "header row is repeated",
    }
    expected_causes = rng.choices(list(message_factories), k=120)
    noise = (
        "INFO: -: begins\n"
        + "WARNING: a: row 1 is odd\n" * 5
        + "ERROR: a: side effect\n"
    )
    logs = [
        noise + f"ERROR: f{n}: {message_factories[cause]()}\r\n" * 2
        for n, cause in enumerate(expected_causes)
    ]
    logs += ["Traceback at line 7\n  in reader", "INFO: -: begins", None]
    expected_causes += ["Traceback at line #", *["no message, exit code 1"] * 2]
    failures = [(n, "import", n // 2, 1, log, None) for n, log in enumerate(logs)]

    result_df = failure_causes(
        make_df(spark, OUTCOMES, [*failures, (999, "import", 1, 3, noise, None)])
    )
    cause_counts = Counter(expected_causes)
    assert rows(result_df, "outcome_id", "cause", "cause_failures") == [
        (n, cause, cause_counts[cause]) for n, cause in enumerate(expected_causes)
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_failure_causes_cover_all_failures_with_low_cardinality(
    spark, table_folders, tables
):
    failed_sql = """FROM version_outcomes
                WHERE kind IN ('validation', 'import') AND coalesce(status_code, 1) NOT IN (0, 3)"""
    actual = outcomes.failure_causes(spark, table_folders[tables]).toArrow()
    expected = run_sql(table_folders[tables], failed_sql)
    assert rows(actual, "kind", "outcome_id") == rows(expected, "kind", "id")
    assert actual["cause"].null_count == 0 and len(actual["cause"].unique()) <= 25


def test_model_outperforms_exit_code_baseline_on_held_out_studies(spark, tmp_path):
    rng = Random(10)
    risk_by_code = {0: 0.05, 3: 0.2, 1: 0.6, None: 0.4}
    tables = {VERSIONS: [], OUTCOMES: [], VERSION_FILES: []}
    code_by_version = {}
    for n in range(4000):
        code_by_version[n], has_meta = (
            rng.choice(list(risk_by_code)),
            rng.random() < 0.8,
        )
        tables[VERSIONS].append((n, n // 3, "h", None, None, None))
        tables[VERSION_FILES].append((n, 1, "meta" if has_meta else "data", None))
        tables[OUTCOMES].append((n, "validation", n, code_by_version[n], None, None))
        if n % 10:
            import_failed = rng.random() < risk_by_code[code_by_version[n]] + (
                0 if has_meta else 0.35
            )
            tables[OUTCOMES].append((n, "import", n, int(import_failed), None, None))

    predictions = rows(
        outcomes.predict_import_failure(spark, write_tables(tmp_path, tables))
    )
    expected_splits = [
        "unlabelled" if n % 10 == 0 else "train" if n // 3 % 5 else "test"
        for n in code_by_version
    ]
    assert [row[1] for row in predictions] == expected_splits
    train, test = (
        [row for row in predictions if row[1] == split] for split in ("train", "test")
    )
    failure_rates = {
        code: fmean(row[2] for row in train if code_by_version[row[0]] == code)
        for code in risk_by_code
    }
    baseline_brier_score = fmean(
        (failure_rates[code_by_version[n]] - label) ** 2 for n, _, label, _ in test
    )
    assert (
        fmean((probability - label) ** 2 for _, _, label, probability in test)
        < baseline_brier_score - 0.005
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_model_predicts_probability_for_every_validated_version(
    spark, table_folders, tables
):
    validated_sql = """SELECT id FROM study_versions WHERE id IN (
                       SELECT study_version_id FROM version_outcomes WHERE kind = 'validation')"""
    predictions = rows(outcomes.predict_import_failure(spark, table_folders[tables]))
    assert [row[:1] for row in predictions] == rows(
        run_sql(table_folders[tables], validated_sql)
    )
    assert all(0 <= row[3] <= 1 for row in predictions)
