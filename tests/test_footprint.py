"""Tests for the storage and shuffle size of catalogue hashes."""

from dataclasses import replace
from pathlib import Path

from pyspark.sql.functions import col

from shelfmark.filesystem import to_local_path
from shelfmark.functions import hashing
from shelfmark.schemas import FILES, LISTING
from shelfmark.workspace import materialize
from tests.helpers import block_hash, make_df, rows


def test_hash_size_on_disk_is_close_to_binary_size(spark, site):
    files_df = spark.range(5000, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 256) AS content_hash", "'' AS stored_path"
    )
    for written_df in (
        materialize(files_df),
        site.state.begin().replace(FILES, files_df),
    ):
        size_bytes = sum(
            Path(to_local_path(url)).stat().st_size for url in written_df.inputFiles()
        )
        assert size_bytes < 5000 * 45


def test_pack_hash_halves_hash_size_and_round_trips_any_string(spark):
    digest = block_hash(b"")
    texts = [
        digest,
        digest.upper(),
        digest[1:],
        f"0{digest[1:]}",
        "",
        "ff",
        "\xff",
        "no hash",
        " 0a",
        None,
    ]
    input_df = make_df(spark, "text string", zip(texts))
    packed_df = input_df.withColumn("key", hashing.pack_hash("text"))
    unpacked_df = packed_df.select("text", hashing.unpack_hash(col("key")))
    assert dict(unpacked_df.collect()) == dict(zip(texts, texts))
    assert rows(packed_df.filter(col("text") == digest).selectExpr("length(key)")) == [
        (33,)
    ]
