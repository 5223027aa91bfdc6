"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from shelfmark.distributed.joins import skew_join
from shelfmark.llm.batches import text_or_empty
from shelfmark.workspace import materialize

# Row limit for broadcasting a narrow table. Above it, both sides of the join are shuffled.
MAX_BROADCAST_ROWS = 1_000_000


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text"), *extra_cols
    )


def document_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids.

    Identical rows share a key. Spark treats nulls inside structs as equal, so joins are null-safe.
    """
    text_hash = xxhash64(text_or_empty("text")).alias("text_hash")
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash)


def filter_by_document_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents to a materialized table on its ``key`` column."""
    key_name = unique_column_name(docs, "key")
    join_keys = broadcast_if_small(keys.select(col("key").alias(key_name)))
    return docs.join(join_keys, document_key() == col(key_name), how)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a narrow, materialized table is small enough to broadcast. Runs a count job."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if can_broadcast(df) else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup table: broadcast it if small, otherwise salt hot keys."""
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), on, how)
    return skew_join(df, lookup, on, how)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, limit: int | None
) -> DataFrame:
    """Return ``text`` and ``label`` for all labelled ids, or up to ``limit`` sampled by id hash.

    Null labels are ignored, and an id with multiple labels takes the highest. Identical texts are
    deduplicated, also keeping the highest label.
    """
    selected_labels = (
        labels.select("doc_id", col(label).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    if limit is not None:
        selected_labels = selected_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            limit
        )
    examples = select_id_and_text(docs).join(
        broadcast_if_small(materialize(selected_labels)), "doc_id"
    )
    return examples.groupBy("text").agg(F.max("label").alias("label"))
