"""Test skew-safe primitives against brute-force results, using much lower size thresholds."""

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id

from shelfmark.distributed import digests, groups, joins, ordering
from shelfmark.distributed.components import connected_components
from shelfmark.operators import fingerprints, integrity
from shelfmark.schemas import GRANTS
from shelfmark.workspace import materialize
from tests.helpers import count_scanned_files, get_final_plan, make_df, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed():
    """Return (key, position, value) rows where about half share one key and most values are null."""
    rng = Random(5)
    return [
        (
            rng.choice(["hot", f"k{rng.randrange(30)}"]),
            position,
            rng.choice([None] * 9 + [n]),
        )
        for n, position in enumerate(rng.sample(range(-(2**50), 2**50), 600))
    ]


def test_rows_are_numbered_across_partitions(spark, skewed):
    input_df = make_df(spark, "key string, position long, value long", skewed)
    numbered_df = ordering.add_row_number(input_df, ["position"], "n", after=2**31 - 5)
    expected = list(enumerate(sorted(row[1] for row in skewed), start=2**31 - 4))
    assert rows(numbered_df, "n", "position") == expected
    assert rows(ordering.add_row_number(input_df.limit(0), ["position"], "n")) == []


@pytest.mark.parametrize("limit", [50, 10_000], ids=["sliced", "plain"])
def test_window_functions_match_python_reference(spark, skewed, monkeypatch, limit):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", limit)
    input_df = make_df(spark, "key string, position long, value long", skewed)
    order_by = [desc("position")]
    result_df = ordering.add_group_row_number(input_df, ["key"], order_by, "n")
    result_df = ordering.add_running_total(
        result_df, ["key"], order_by, expr("ifnull(value, -1)"), "total"
    )
    result_df = ordering.add_previous_value(
        result_df, ["key"], order_by, col("value"), "previous"
    )

    expected = []
    state = defaultdict(lambda: (0, 0, None))
    for key, position, value in sorted(skewed, key=lambda row: -row[1]):
        n, total, previous = state[key]
        n = n + 1
        total = total + (-1 if value is None else value)
        expected.append((position, n, total, previous))
        state[key] = n, total, previous if value is None else value
    assert rows(result_df, "position", "n", "total", "previous") == expected[::-1]


def test_sort_splits_skewed_group_across_partitions(spark, skewed):
    input_df = make_df(spark, "key string, position long, value long", skewed)
    counts_df = (
        ordering.sort_with_partition_offsets(input_df, ["key", "position"])
        .groupBy("key", "_slice")
        .count()
    )
    assert max(rows(counts_df, "count"))[0] < len(skewed) / 5


@pytest.mark.parametrize("buckets", [2, 1 << 14], ids=["crowded", "roomy"])
def test_large_group_filter_selects_complete_groups(
    spark, skewed, monkeypatch, buckets
):
    monkeypatch.setattr(groups, "BUCKETS", buckets)
    input_df = make_df(spark, "key string, position long, value long", skewed)
    group_sizes = Counter(key for key, _, _ in skewed)
    filtered_df = input_df.filter(
        groups.build_large_group_filter(input_df, ["key"], count("*") > 100)
    )
    counts = dict(rows(filtered_df.groupBy("key").count()))
    assert "hot" in counts and counts.items() <= group_sizes.items()
    assert (len(counts) == 1) == (buckets > 2)
    assert (
        groups.build_large_group_filter(input_df, ["key"], count("*") > len(skewed))
        is None
    )


def test_sorted_text_digest_matches_python_reference(spark, skewed, monkeypatch):
    monkeypatch.setattr(digests, "RUN_TEXTS", 7)
    rng = Random(6)
    texts = [
        (key, "".join(rng.choices("ab～😀", k=position % 4)))
        for key, position, _ in skewed
    ]

    expected = []
    for group_key in sorted({key for key, _ in texts}):
        encoded_texts = sorted(text.encode() for key, text in texts if key == group_key)
        expected.append(
            (group_key, hashlib.sha256(b"".join(encoded_texts)).hexdigest())
        )
    input_df = make_df(
        spark, "key string, text string", [*texts, ("hot", None), ("only nulls", None)]
    )
    assert rows(digests.sorted_text_digest(input_df, ["key"], col("text"))) == expected


@pytest.mark.parametrize(
    "limit", [0, 1000, 10**6], ids=["all long", "mixed", "all short"]
)
def test_fingerprints_match_python_reference(spark, skewed, monkeypatch, limit):
    monkeypatch.setattr(fingerprints, "MAX_LIST_BYTES", limit)
    monkeypatch.setattr(digests, "RUN_TEXTS", 7)
    rng = Random(6)
    files = [
        (
            key,
            "".join(rng.choices("ab～😀", k=position % 4)),
            "a" if value is None else "ba",
        )
        for key, position, value in skewed
    ]
    files += [
        ("hot", "d/access.txt", "a"),
        *(("no data", "access.txt", digest) for digest in "ab"),
    ]

    expected = []
    for study in sorted({key for key, _, _ in files}):
        study_files = {(path, digest) for key, path, digest in files if key == study}
        encoded_entries = sorted(
            (path + digest).encode()
            for path, digest in study_files
            if "access" not in path
        )
        has_conflict = len(dict(study_files)) < len(study_files)
        digest = hashlib.sha256(b"".join(encoded_entries)).hexdigest()
        expected.append(("lab", study, digest, len(encoded_entries), has_conflict))
    input_df = make_df(
        spark, "study_name string, file_path string, content_hash string", files
    )
    entries_df = input_df.withColumn("org_name", lit("lab"))
    assert rows(fingerprints.compute_study_fingerprints(entries_df)) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_distributes_hot_keys_without_aqe_skew_handling(
    spark, configure, monkeypatch, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    key_expr = "int(if(id % 3 = 0, id % 997, id % 3)) AS key"
    fact_df = spark.range(0, 9000, 1, 8).selectExpr("id", key_expr)
    lookup_df = spark.range(2, 500).selectExpr("id AS key", "-id AS value")

    joined_df = joins.skew_join(fact_df, lookup_df, "key", how)
    assert rows(joined_df) == rows(fact_df.join(lookup_df, "key", how))
    key_partitions = rows(joined_df.select("key", spark_partition_id()))
    hot_row_counts = Counter(
        partition_id for key, partition_id in key_partitions if key in (1, 2)
    )
    assert max(hot_row_counts.values()) < hot_row_counts.total() / 2


def test_skew_join_matches_ints_with_bigints(spark):
    keys_df = make_df(spark, "id int", [(1,), (1,), (2,), (None,)])
    lookup_df = make_df(spark, "id long, name string", [(1, "one"), (None, "nobody")])
    expected = [(None, None), (1, "one"), (1, "one"), (2, None)]
    assert rows(joins.skew_join(keys_df, lookup_df, "id", "left")) == expected


@pytest.mark.parametrize("limit", [100, 1000], ids=["too many keys", "few keys"])
def test_prefiltered_joins_match_plain_joins_regardless_of_broadcast_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    wide_df = spark.range(5000).selectExpr("string(id) AS key", "id AS payload")
    keys_df = spark.range(0, 6000, 20).selectExpr("string(id) AS key")
    for how in ("inner", "left", "left_anti"):
        assert rows(joins.lookup_join(keys_df, wide_df, "key", how)) == rows(
            keys_df.join(wide_df, "key", how)
        )
    joined_df = joins.join_and_transform_wide(wide_df, keys_df, "key", lambda df: df)
    assert rows(joined_df) == rows(wide_df.join(keys_df, "key"))
    assert joins.prefilter(wide_df, keys_df, "key").count() == (
        250 if limit > 300 else 5000
    )


def test_prefilter_skips_broadcast_when_keys_are_not_selective(spark):
    df = materialize(spark.range(450_000).selectExpr("id", "md5(string(id)) AS key"))
    assert joins.prefilter(df, df.filter("id % 3 = 0"), "key") is df
    assert joins.prefilter(df, df.filter("id % 1000 = 0"), "key").count() == 450


def test_batched_broadcast_join_scans_each_file_once_without_shuffle(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    source_df = spark.range(0, 3000, 1, 6).selectExpr(
        "string(id) AS key", "repeat('x', 50) AS payload"
    )
    source_df.write.parquet(str(tmp_path / "wide table"))
    wide_df = spark.read.parquet(str(tmp_path / "wide table"))
    expected_df = source_df.filter("key LIKE '%7'")

    batches = list(
        joins.broadcast_join_in_batches(wide_df, expected_df.select("key"), "key")
    )
    assert sorted(row for batch in batches for row in rows(batch)) == rows(expected_df)
    assert [count_scanned_files(batch, "payload") for batch in batches] == [2, 2, 2]
    assert not any("hashpartitioning" in get_final_plan(batch) for batch in batches)


def test_connected_components_on_long_chains_and_star_graph(spark):
    nodes = Random(8).sample(range(-1000, 1000), 500)
    random_chain = nodes[:200]
    sorted_chain = sorted(nodes[200:300])
    star_nodes = nodes[300:]
    edges = [
        *zip(random_chain, random_chain[1:]),
        *zip(sorted_chain, sorted_chain[1:]),
        (5000, 5000),
    ]
    edges += [(max(star_nodes), node) for node in star_nodes] * 2
    components = random_chain, sorted_chain, star_nodes
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    result_df = connected_components(make_df(spark, "a long, b long", edges), "a", "b")
    assert rows(result_df) == sorted(expected)


def test_duplicate_key_check_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(groups, "TASK_KEYS", 100)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 150)
    grant_rows = (
        [(f"user{n}", "a") for n in range(1000)]
        + [("user7", "a")]
        + [(None, "hot")] * 299
    )
    violations_df = integrity.unique_violations(
        {GRANTS: materialize(make_df(spark, GRANTS, grant_rows))}
    )
    expected = {("user7", "a", 2), (None, "hot", 299)}
    assert Counter(rows(violations_df, "value_1", "value_2", "row_count")) == Counter(
        expected
    )
    assert re.search(
        r"hashpartitioning\(email#\w+, authority#\w+, 13\)",
        get_final_plan(violations_df),
    )
