"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. They are then bucketed
so that any pair within the Hamming radius shares a bucket (Manku, Jain and Das Sarma, "Detecting
Near-Duplicates for Web Crawling", WWW 2007). Skewed buckets are split into tiles across tasks. Each
task emits a spanning forest instead of every matching pair, which preserves connectivity.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelfmark.distributed.components import connected_components
from shelfmark.llm.batches import Batches, map_partitions, apply_text_udf
from shelfmark.llm.bit_slices import BITS, find_near_pairs
from shelfmark.llm.frames import (
    broadcast_if_small,
    document_key,
    join_lookup,
    filter_by_document_keys,
)
from shelfmark.workspace import materialize

SEED = 42
# Larger buckets are split into slices of about this many rows. A tile covers one or two slices.
SLICE_ROWS = 16_384
# Number of edges a task merges at a time, before the global connected components step.
LINK_BATCH_SIZE = 1_000_000
SHINGLE_BATCH_SIZE = 1 << 16
# Shuffling a fingerprint takes about as long as this many comparisons.
_COMPARISONS_PER_SHUFFLED_ROW = 1000


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words``
    words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> np.ndarray:
        word_lists = (
            data.as_py().lower().split() for data in texts.cast(pa.large_binary())
        )
        return np.frombuffer(
            b"".join(_simhash(words, shingle_words) for words in word_lists), "<i8"
        )

    return apply_text_udf(fingerprint_batch, "long", text)


def find_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    ``radius``. Texts without words form one group, and duplicate rows are preserved. A row with a
    null id still links other rows, but ``component_id`` is null only if the group has no other id.
    Texts are never truncated. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_groups(docs, shingle_words, radius).select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep only the row with the lowest id in each near-duplicate group, with all its columns.

    Null ids sort last, a hash of the text breaks ties, and identical rows are deduplicated.
    """
    by_key = _assign_groups(docs, shingle_words, radius).groupBy(
        "key", expr("key = first AS stays")
    )
    duplicate_keys = materialize(by_key.count().filter("NOT stays OR count > 1"))
    unique_docs = filter_by_document_keys(docs, duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    tied_groups = filter_by_document_keys(docs, tied_keys, "left_semi").groupBy(
        document_key()
    )
    return unique_docs.union(
        tied_groups.agg(any_value(struct("*")).alias("row")).select("row.*")
    )


def cluster_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each ``fingerprint`` that has a near duplicate to ``root``, the lowest in its component.

    The input must be materialized and distinct.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must be from 0 to {BITS - 1}.")
    masks = build_bucket_masks(radius, fingerprints.count())
    bucketed = fingerprints.select(
        "fingerprint",
        explode(array(*(_bucket_hash(mask) for mask in masks))).alias("bucket"),
    )
    tiles = (
        _assign_tiles(bucketed).repartition("tile").sortWithinPartitions("tile", "side")
    )
    edges = materialize(
        map_partitions(tiles, partial(_link_tiles, radius), "a long, b long")
    )
    partitioned_edges = edges.repartition(edges.count() // LINK_BATCH_SIZE + 1)
    forests = map_partitions(
        partitioned_edges, partial(_merge_links, LINK_BATCH_SIZE), "a long, b long"
    )
    return connected_components(forests, "a", "b").toDF("fingerprint", "root")


def build_bucket_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius match under at least one.

    Bits are assigned round-robin to blocks, of which at most ``radius`` can differ. More blocks
    give smaller buckets but more buckets per fingerprint. The block count with the lowest estimated
    cost is used; results are exact for any choice.
    """

    def estimate_cost(n_blocks: int) -> float:
        bucket_size = n_fingerprints / 2 ** (BITS * (n_blocks - radius) / n_blocks)
        return comb(n_blocks, radius) * (
            _COMPARISONS_PER_SHUFFLED_ROW + bucket_size / 2
        )

    n_blocks = min(range(radius + 1, BITS + 1), key=estimate_cost)
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return [sum(subset) for subset in combinations(block_masks, n_blocks - radius)]


def _simhash(words: list[bytes], shingle_words: int) -> bytes:
    shingles = zip(
        *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first`` (its group's canonical key)."""

    def min_key(key_col: str) -> Column:
        return min_by(key_col, struct(col(key_col)["doc_id"].isNull(), key_col)).alias(
            "first"
        )

    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprinted = materialize(
        docs.select(document_key().alias("key"), fingerprint_col)
    )
    by_fingerprint = fingerprinted.groupBy("fingerprint")
    distinct = materialize(by_fingerprint.agg(min_key("key"), count("*").alias("n")))
    roots = cluster_fingerprints(distinct.select("fingerprint"), radius)

    def with_root(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, roots, "fingerprint", "left")
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    # Most groups are singletons. Excluding them keeps the lookup tables small.
    groups = (
        with_root(distinct).groupBy("root").agg(min_key("first"), F.sum("n").alias("n"))
    )
    canonical_keys = materialize(groups.filter("n > 1").drop("n"))
    assigned = join_lookup(with_root(fingerprinted), canonical_keys, "root", "left")
    return assigned.withColumn("first", coalesce("first", "key"))


def _bucket_hash(mask: int) -> Column:
    signed_mask = lit(int(np.uint64(mask).astype(np.int64))).cast("long")
    return xxhash64(signed_mask, col("fingerprint").bitwiseAND(signed_mask))


def _assign_tiles(bucketed: DataFrame) -> DataFrame:
    """Assign a ``tile`` id to each pair of slices within a bucket.

    ``side`` is 1 for the lower slice, 2 for the higher, and 0 for a slice paired with itself.
    """
    n_slices = ceil(count("*") / SLICE_ROWS).alias("slices")
    skewed_buckets = materialize(
        bucketed.groupBy("bucket").agg(n_slices).filter("slices > 1")
    )
    return (
        bucketed.join(broadcast_if_small(skewed_buckets), "bucket", "left")
        .fillna({"slices": 1})
        .selectExpr(
            "fingerprint",
            "bucket",
            "pmod(xxhash64(fingerprint), slices) AS own",
            "explode(sequence(0, slices - 1)) AS other",
        )
        .selectExpr(
            "fingerprint",
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "CASE WHEN own < other THEN 1 WHEN own > other THEN 2 ELSE 0 END AS side",
        )
    )


def _link_tiles(radius: int, batches: Batches) -> Iterator[dict]:
    for batch in _rebatch_by_tile(batches):
        fingerprints, tile, side = (column.to_numpy() for column in batch.columns)
        indices = np.arange(len(tile))
        stops = np.searchsorted(tile, tile, side="right")
        # Compare side 0 with later rows in its tile, and side 1 with side 2. Skip side 2 itself.
        side2_indices = np.append(np.flatnonzero(side == 2), len(tile))
        starts = np.choose(
            side,
            [
                indices + 1,
                side2_indices[np.searchsorted(side2_indices, indices)],
                stops,
            ],
        )
        roots = indices
        for src, dst in find_near_pairs(
            fingerprints.view(np.uint64), starts, stops, radius
        ):
            roots = _union_components(roots, src, dst)
        yield _spanning_forest_edges(fingerprints, roots)


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch rows sorted by tile so that no tile spans multiple batches."""
    remainder = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*remainder, batch])
        tile = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile, tile[-1])
        remainder = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from remainder


def _merge_links(limit: int, batches: Batches) -> Iterator[dict]:
    """Buffer about ``limit`` edges at a time and reduce them to a spanning forest."""

    def build_forest(edge_batches: list[pa.RecordBatch]) -> dict:
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in "ab" for batch in edge_batches]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        return _spanning_forest_edges(
            nodes, _union_components(np.arange(len(nodes)), *indices.reshape(2, -1))
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield build_forest(buffer)
            buffer = []
    if buffer:
        yield build_forest(buffer)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union each ``src`` with its ``dst`` and return the lowest index in each node's component."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _spanning_forest_edges(nodes: np.ndarray, roots: np.ndarray) -> dict:
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return {"a": nodes[non_roots], "b": nodes[roots[non_roots]]}
