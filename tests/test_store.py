"""Tests for the table store and scratch workspace."""

import os
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from shelfmark.errors import CommitConflictError
from shelfmark.filesystem import Folder
from shelfmark.schemas import LONG, LOST_BODIES, TEXT, Table
from shelfmark.sources.store import TableStore
from shelfmark.workspace import get_shared_folder
from tests.helpers import make_df, rows

LEFT = Table("left", dict(id=LONG, value=TEXT), key=("id",))
RIGHT = Table("right", LEFT.columns, key=("id",))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "the store")


def write(txn, operation: str, table: Table, *records: tuple) -> None:
    getattr(txn, operation)(table, make_df(txn.spark, table, records))


def test_unwritten_table_reads_as_empty_with_declared_schema(store):
    assert store.read(LEFT).dtypes == [("id", "bigint"), ("value", "string")]
    assert rows(store.read(LEFT)) == []


def test_commit_is_atomic_across_tables(store):
    txn = store.begin()
    write(txn, "append", LEFT, (1, "a"))
    write(txn, "replace", RIGHT, (2, "b"))
    assert rows(txn.read(LEFT)) == [(1, "a")]
    assert rows(store.read(LEFT)) == rows(store.read(RIGHT)) == []
    txn.commit()
    assert rows(store.read(LEFT)) + rows(store.read(RIGHT)) == [(1, "a"), (2, "b")]


def test_failed_transaction_commits_nothing(store):
    with pytest.raises(KeyError), store.begin() as txn:
        write(txn, "append", LEFT, (1, "lost"))
        raise KeyError
    with store.begin() as txn:
        write(txn, "append", LEFT, (1, "kept"))
    assert rows(store.read(LEFT)) == [(1, "kept")]


def test_upsert_replaces_all_rows_with_matching_keys(store):
    batches = (
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")],
        [(1, "e"), (1, "f"), (None, "g")],
        [(1, "h"), (3, "i"), (None, "j")],
    )
    for batch in batches:
        with store.begin() as txn:
            write(txn, "upsert", LEFT, *batch)
    assert rows(store.read(LEFT)) == [(None, "j"), (1, "h"), (2, "c"), (3, "i")]


def test_upsert_of_new_keys_does_not_rewrite_existing_files(store):
    with store.begin() as txn:
        write(txn, "append", LEFT, (1, "a"))
    (original_folder,) = txn.folders(LEFT)
    for key, is_retained in ((2, True), (1, False)):
        with store.begin() as txn:
            txn.upsert(
                LEFT, make_df(txn.spark, LEFT, [(key, "b")]), replacing=col("id") <= 1
            )
        assert (original_folder in txn.folders(LEFT)) == is_retained
    assert rows(store.read(LEFT)) == [(1, "b"), (2, "b")]


@pytest.mark.usefixtures("many_partitions")
def test_upsert_rewrites_only_affected_key_range(spark, store):
    def upsert(ids: range, value: str) -> set[str]:
        with store.begin() as txn:
            write(txn, "upsert", LEFT, *((n, value) for n in ids))
        return set(store.read(LEFT).inputFiles())

    with store.begin() as txn:
        txn.append(
            LEFT, spark.range(1000).selectExpr("id", "'a' AS value").repartition(4)
        )
    initial_files = upsert(range(0, 1000, 25), "b")
    files_after_row = upsert(range(501, 502), "c")
    files_after_range = upsert(range(991, 999), "d")

    assert (
        len(initial_files) > 8
        and len(initial_files - files_after_row)
        == len(files_after_row - files_after_range)
        == 1
    )
    expected = {n: "a" if n % 25 else "b" for n in range(1000)}
    expected |= {501: "c"} | dict.fromkeys(range(991, 999), "d")
    assert rows(store.read(LEFT)) == list(expected.items())


def test_delete_does_not_modify_external_files(spark, store, tmp_path):
    external_path = f"file:{tmp_path}/é 100%"
    spark.range(0, 30, 1, 3).selectExpr("id", "'a' AS value").write.parquet(
        external_path
    )
    with store.begin() as txn:
        txn.set_folders(LEFT, [external_path])
        write(txn, "delete", LEFT, (99, None))
        assert txn.folders(LEFT) == [external_path]
        write(txn, "delete", LEFT, (5, None))
        write(txn, "delete", LEFT, (25, None))
    assert rows(store.read(LEFT), "id") == [(n,) for n in range(30) if n not in (5, 25)]
    assert spark.read.parquet(external_path).count() == 30


def test_delete_raises_for_table_without_key(spark, store):
    with pytest.raises(ValueError, match="no key"):
        store.begin().delete(LOST_BODIES, make_df(spark, LOST_BODIES, []))


def test_empty_write_creates_no_commit(store):
    for records in ([(1, "a")], []):
        with store.begin() as txn:
            write(txn, "upsert", LEFT, *records)
    assert store.snapshot().number == 1


def test_concurrent_commit_raises_conflict(store):
    stale_txn = store.begin()
    write(stale_txn, "append", LEFT, (1, "slow"))
    with store.begin() as concurrent_txn:
        write(concurrent_txn, "append", LEFT, (2, "quick"))
    with pytest.raises(CommitConflictError):
        stale_txn.commit()
    assert rows(store.read(LEFT)) == [(2, "quick")]


def test_commit_race_does_not_overwrite_other_writer(store, monkeypatch):
    original_link = os.link

    def link_after_concurrent_commit(source, target) -> None:
        Path(target).write_text('{"tables": {}, "marks": {"winner": "other"}}')
        original_link(source, target)

    monkeypatch.setattr(os, "link", link_after_concurrent_commit)
    with pytest.raises(CommitConflictError), store.begin() as txn:
        txn.marks["winner"] = "this"
    assert store.snapshot().marks == {"winner": "other"}


def test_text_file_io_on_hadoop_only_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.small-files.link./data"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    folder = Folder(spark, "viewfs://small-files/data/site")
    assert [folder.create_text("name", text) for text in ("first", "second")] == [
        True,
        False,
    ]
    assert folder.read_text("name") == "first"
    folder.replace_text("name", "third")
    assert folder.read_text("name") == (tmp_path / "site/name").read_text() == "third"


def test_copied_store_opens_at_latest_commit(spark, store, tmp_path):
    with store.begin() as txn:
        write(txn, "append", LEFT, (1, "a"))
    for number in range(2, 14):
        with store.begin() as txn:
            txn.marks["number"] = number
    copied_store = TableStore(
        spark, shutil.copytree(tmp_path / "the store", tmp_path / "copy")
    )
    assert copied_store.snapshot().marks == {"number": 13}
    assert all("/copy/" in path for path in copied_store.read(LEFT).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
