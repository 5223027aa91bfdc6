"""Hash file bodies and decode them as text without shuffling them.

Bodies make up nearly all of a deployment's data. Each body is processed in the task that reads it,
and only the small result is shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    when,
)

from shelfmark.distributed.joins import join_and_transform_wide, skew_join
from shelfmark.functions.hashing import (
    BLOCK_BYTES,
    block_digest_list,
    content_hash,
    hash_of_digests,
)
from shelfmark.functions.text import (
    IDENTIFIER_KEY,
    STUDY_TYPE_KEY,
    has_key,
    is_study_meta,
    is_valid_access,
    study_identifier,
    utf8_text,
)
from shelfmark.workspace import materialize


def body_facts(bodies: DataFrame, *kept: str) -> DataFrame:
    """Compute each body's catalogue metadata: its size, hash and ``text_metadata_columns``.

    Spark prunes the columns that a query doesn't use. Columns in ``kept`` are passed through.
    """
    body = col("body")
    return bodies.select(
        "stored_path",
        *kept,
        expr("bigint(octet_length(body)) AS size_bytes"),
        # If the hash were nullable, a join on it would add a null filter that rehashes each body.
        coalesce(content_hash(body), lit("")).alias("actual_hash"),
        *text_metadata_columns(body),
    )


def text_metadata_columns(body: Column) -> list[Column]:
    """Return ``is_valid_access``, ``is_study_meta`` and, for study metadata, the ``identifier``."""
    is_study_metadata = is_study_meta(body)
    return [
        is_valid_access(body).alias("is_valid_access"),
        is_study_metadata.alias("is_study_meta"),
        when(is_study_metadata, study_identifier(utf8_text(body))).alias("identifier"),
    ]


def aggregate_text_chunks(chunks: DataFrame) -> DataFrame:
    """Compute ``text_metadata_columns`` for files split into (``piece_no``, ``piece``) rows.

    Each chunk must contain whole lines. All other columns form the key that identifies the file.
    """
    chunk = col("piece")
    file_keys = chunks.drop("piece_no", "piece").columns
    has_identifier = has_key(chunk, IDENTIFIER_KEY)
    chunk_metadata = chunks.select(
        *file_keys,
        is_valid_access(chunk).alias("only_emails"),
        has_key(chunk, STUDY_TYPE_KEY).alias("has_type"),
        when(has_identifier, col("piece_no")).alias("naming_piece"),
        when(has_identifier, study_identifier(utf8_text(chunk))).alias("identifier"),
    )
    is_study_meta_sql = "bool_or(has_type) AND count(naming_piece) > 0"
    return chunk_metadata.groupBy(*file_keys).agg(
        expr("bool_and(only_emails) AS is_valid_access"),
        expr(f"{is_study_meta_sql} AS is_study_meta"),
        expr(
            f"if({is_study_meta_sql}, max_by(identifier, naming_piece), NULL) AS identifier"
        ),
    )


def parse_texts(
    requested_files: DataFrame,
    bodies: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``parse`` to the ``file_id`` and ``text`` of each requested file that is valid UTF-8.

    ``requested_files`` has ``file_id`` and ``stored_path``. Only these files are decoded, and no
    bodies are shuffled.
    """

    def decode_and_parse(matched_bodies: DataFrame) -> DataFrame:
        text_array = array_compact(array(utf8_text(col("body"))))
        return parse(
            matched_bodies.select("file_id", explode(text_array).alias("text"))
        )

    return join_and_transform_wide(
        bodies, requested_files, "stored_path", decode_and_parse
    )


def block_digests(bodies: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per block of each body, with the body's hash. An empty body yields one row."""
    hashed = bodies.select(
        "stored_path",
        expr("bigint(octet_length(body)) AS size_bytes"),
        block_digest_list("body", block_bytes).alias("digests"),
    ).withColumn("content_hash", hash_of_digests("digests"))
    blocks = hashed.selectExpr(
        "* EXCEPT (digests)", "posexplode_outer(digests) AS (block_no, block_digest)"
    ).fillna({"block_no": 0})
    remaining_bytes = col("size_bytes") - col("block_no").cast("long") * block_bytes
    return blocks.select(
        "stored_path",
        "block_no",
        least(remaining_bytes, lit(block_bytes)).alias("block_bytes"),
        "block_digest",
        "content_hash",
    )


def hash_numbered_blocks(blocks: DataFrame) -> DataFrame:
    """Compute ``block_digests`` from (``stored_path``, ``block_no``, ``block``) rows.

    Use this for files too large for one row. Blocks may be in any order and in any partition.
    """
    digests = materialize(
        blocks.selectExpr(
            "stored_path",
            "block_no",
            "bigint(octet_length(block)) AS block_bytes",
            "if(octet_length(block) > 0, sha2(block, 256), NULL) AS block_digest",
        )
    )
    hashes = aggregate_block_digests(digests, ["stored_path"]).drop("size_bytes")
    return skew_join(digests, hashes, "stored_path")


def aggregate_block_digests(
    digests: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate (``block_no``, ``block_bytes``, ``block_digest``) rows into one row per file.

    A file's digests are collected into one row, at 64 bytes per 4 MiB: 16 MB for a terabyte.
    ``extra_aggs`` are additional aggregates over the file's blocks.
    """
    sorted_digests = expr(
        "sort_array(collect_list(struct(block_no, block_digest))).block_digest"
    )
    return digests.groupBy(*keys).agg(
        expr("sum(block_bytes) AS size_bytes"),
        hash_of_digests(sorted_digests).alias("content_hash"),
        *extra_aggs,
    )
