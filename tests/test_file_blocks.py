"""Tests for reading files as numbered blocks."""

import pickle
from random import Random

from pyspark.sql import DataFrameReader

from shelfmark.operators.bodies import block_digests, hash_numbered_blocks
from shelfmark.schemas import BODIES
from shelfmark.sources.file_blocks import (
    OPEN_COST_BYTES,
    FileBlocksDataSource,
    read_blocks,
)
from tests.helpers import make_df, rows
from tests.test_cycles import write_files

BLOCK_BYTES = OPEN_COST_BYTES


def test_read_blocks_splits_large_files_packs_small_files_and_preserves_digests(
    spark, tmp_path
):
    sizes = {
        "big.gz": 19 * BLOCK_BYTES + 1,
        "exact": 4 * BLOCK_BYTES,
        "s/.hidden": 3,
        "s/_é": 1,
        "s/empty": 0,
    }
    files = {name: Random(size).randbytes(size) for name, size in sizes.items()}
    write_files(tmp_path, files)
    blocks_df = read_blocks(
        spark, str(tmp_path), BLOCK_BYTES, partition_bytes=4 * BLOCK_BYTES
    )

    file_partitions = rows(
        blocks_df.selectExpr("stored_path", "spark_partition_id()").distinct()
    )
    small_file_partitions = [(name, 6) for name in files if name.startswith("s/")]
    assert file_partitions == [
        *(("big.gz", partition_id) for partition_id in range(5)),
        ("exact", 5),
        *small_file_partitions,
    ]
    expected_df = block_digests(make_df(spark, BODIES, files.items()), BLOCK_BYTES)
    assert rows(hash_numbered_blocks(blocks_df)) == rows(expected_df)


def test_read_blocks_returns_no_rows_for_empty_folder(spark, tmp_path):
    assert rows(read_blocks(spark, str(tmp_path))) == []


def test_input_partitions_do_not_embed_file_list(spark, tmp_path, monkeypatch):
    write_files(tmp_path, {f"{n % 3}/file-{n}": b"x" for n in range(600)})
    captured_options = {"path": str(tmp_path)}
    set_options = DataFrameReader.options

    def capture_options(reader, **options):
        captured_options.update(options)
        return set_options(reader, **options)

    monkeypatch.setattr(DataFrameReader, "options", capture_options)
    blocks_df = read_blocks(spark, str(tmp_path))
    assert blocks_df.count() == 600
    assert (
        len(
            pickle.dumps(
                FileBlocksDataSource(captured_options)
                .reader(blocks_df.schema)
                .partitions()
            )
        )
        < 1000
    )
