"""Partition similar documents into size-balanced shards, one per leaf of a k-d tree.

Each point is a group of identical texts, with metadata as its coordinates and byte size as its
weight. All nodes on a level are split together, each at the weighted median of its widest
dimension. Medians are estimated from distributed histograms, so a node's points are never sorted
or collected, and the texts are never shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    crc32,
    desc,
    expr,
    least,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from shelfmark.distributed.joins import skew_join
from shelfmark.distributed.ordering import add_group_row_number
from shelfmark.llm.batches import text_or_empty
from shelfmark.llm.frames import broadcast_if_small, document_key, unique_column_name
from shelfmark.workspace import materialize

TARGET_BYTES = 1 << 30
# Capped because each level collects and broadcasts one row per node.
MAX_SHARDS = 1 << 20
# Each histogram has STEPS intervals along the split dimension, subdivided into bins by text hash.
# This lets a heavily skewed value be split like any other, to within about 0.1% of the node.
STEPS, BINS_PER_STEP = 64, 1024


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    n_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    Nodes are split until there are ``n_shards`` leaves, by default enough to bring the mean shard
    size down to ``target_bytes``. ``size`` is the UTF-8 byte length plus one, so null and empty
    texts have size 1. ``slot`` is the zero-based row number in a shard, ordered by ID, nulls first.

    Numeric dimensions keep their order, with nulls and non-finite values mapped to 0. Other types
    are hashed, including nulls. Dimension widths are normalized by those of the whole table, and
    ties go to the first dimension. Duplicate rows get the same shard and different slots. Some
    shards stay empty if there are too few texts, empty input gives empty output, and other columns
    are ignored.

    Identical texts always share a shard, and a text is never split, whatever its length. Each split
    can therefore miss its median by up to half the weight of the group at the median, and a shard's
    size differs from the mean by at most about the size of the largest group. Group weights are
    capped at one shard, so an oversized group leaves the remaining shards balanced.
    """
    text = text_or_empty("text")
    metadata = materialize(
        docs.select(
            document_key().alias("key"),
            (octet_length(text).cast("long") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            array(
                *(_dimension_value(docs, dimension) for dimension in dimensions)
            ).alias("place"),
        )
    ).select("*", "key.*")
    total_bytes = metadata.agg(F.sum("size")).first()[0] or 1
    n_shards = -(-total_bytes // target_bytes) if n_shards is None else n_shards
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(
            f"The number of shards must be from 1 to {MAX_SHARDS}, not {n_shards}."
        )

    leaves = _build_kd_tree(
        _build_weighted_points(metadata, total_bytes, n_shards),
        n_shards,
        len(dimensions),
    )
    shards = leaves.select("text_hash", col("node").cast("int").alias("shard"))
    assigned = skew_join(metadata.drop("place"), shards, "text_hash")
    numbered = add_group_row_number(
        assigned, ["shard"], ["doc_id", "text_hash"], "number", split=True
    )
    return numbered.selectExpr(
        "key", "doc_id", "size", "text_crc32", "shard", "number - 1 AS slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, folder: str) -> None:
    """Write the documents to a new folder as one Parquet file per shard, sorted in slot order.

    Partition directories are named ``shard=N``, prefixed with underscores on a column name clash.
    """
    key_col = unique_column_name(docs, "key")
    shard_col = unique_column_name(docs, "shard")
    lookup = assignment.select(
        col("key").alias(key_col), col("shard").alias(shard_col)
    ).distinct()
    assigned = docs.join(
        broadcast_if_small(materialize(lookup)), document_key() == col(key_col)
    )
    ordered = (
        assigned.repartition(shard_col)
        .sortWithinPartitions(shard_col, key_col)
        .drop(key_col)
    )
    ordered.write.partitionBy(shard_col).parquet(folder)


def _dimension_value(docs: DataFrame, dimension: Column | str) -> Column:
    value = col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        return xxhash64(value).cast("double")
    coordinate = value.cast("double")
    return when(F.abs(coordinate) < float("inf"), coordinate).otherwise(0.0)


def _build_weighted_points(
    metadata: DataFrame, total_bytes: int, n_shards: int
) -> DataFrame:
    """Build one point per group of identical texts, with ``weight`` capped at one shard's size."""
    aggregations = F.sum("size").alias("weight"), F.min("place").alias("place")
    groups = materialize(metadata.groupBy("text_hash").agg(*aggregations))
    for (weight,) in groups.select("weight").orderBy(desc("weight")).take(n_shards - 1):
        if weight > total_bytes / n_shards:
            total_bytes = total_bytes - weight
            n_shards = n_shards - 1
    return groups.withColumn(
        "weight", least("weight", lit(total_bytes // n_shards + 1))
    )


def _build_kd_tree(points: DataFrame, n_shards: int, n_dimensions: int) -> DataFrame:
    """Assign each point to a leaf ``node``. A node's ID is the first shard ID in its subtree."""
    points = points.withColumn("node", lit(0).cast("long"))
    leaf_counts, root_widths = {0: n_shards}, None
    while max(leaf_counts.values()) > 1:
        nodes, lower_bounds, widths = _bounding_boxes(points, n_dimensions)
        if not nodes:
            break
        if root_widths is None:
            root_widths = np.where(widths[0] > 0, widths[0], 1)
        split_dims = np.argmax(widths / root_widths, axis=1)
        split_indices = np.arange(len(nodes)), split_dims
        splits = pa.table(
            {
                "node": nodes,
                "leaves": [leaf_counts[node] for node in nodes],
                "dimension": split_dims.astype(np.int32),
                "low": lower_bounds[split_indices],
                "width": widths[split_indices],
            }
        )
        splits = splits.join(_weighted_medians(_with_bins(points, splits)), "node")
        child = expr("if(bin >= cut, node + leaves div 2, node)")
        children = _with_bins(points, splits).withColumn("node", child)
        points = materialize(children.select(*points.columns))
        # A finished leaf has an empty left child, so its right child overwrites the same node ID.
        left_counts = {node: leaf_counts[node] // 2 for node in nodes}
        leaf_counts = left_counts | {
            node + n: leaf_counts[node] - n for node, n in left_counts.items()
        }
    return points


def _bounding_boxes(
    points: DataFrame, n_dimensions: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the non-empty nodes with their lower bound and width in each dimension."""
    bounds = (
        agg(col("place")[dim]) for agg in (F.min, F.max) for dim in range(n_dimensions)
    )
    boxes = points.groupBy("node").agg(array(*bounds).alias("ends")).toArrow()
    mins, maxs = np.reshape(boxes["ends"].to_pylist(), (-1, 2, n_dimensions)).swapaxes(
        0, 1
    )
    return boxes["node"].to_pylist(), mins, maxs - mins


def _with_bins(points: DataFrame, splits: pa.Table) -> DataFrame:
    """Join each point to its node's split parameters and add its histogram ``bin``."""
    step = (
        f"coalesce(floor(try_divide(get(place, dimension) - low, width) * {STEPS}), 0)"
    )
    # Salt the hash per node so that deeper levels keep the same bin resolution as the root.
    bin_ = f"{step} * {BINS_PER_STEP} + pmod(xxhash64(text_hash, node, leaves), {BINS_PER_STEP})"
    splits_df = broadcast(points.sparkSession.createDataFrame(splits))
    return points.join(splits_df, "node").withColumn("bin", expr(bin_))


def _weighted_medians(binned: DataFrame) -> pa.Table:
    """Find the ``cut`` bin that best divides each node's weight by its children's leaf counts."""
    histogram = binned.groupBy("node", "leaves", "bin").agg(
        F.sum("weight").alias("weight")
    )
    node_window = Window.partitionBy("node")
    preceding_weight = F.sum("weight").over(node_window.orderBy("bin")) - col("weight")
    target_weight = F.sum("weight").over(node_window) * expr("(leaves div 2) / leaves")
    return (
        histogram.select(
            "node", "bin", F.abs(preceding_weight - target_weight).alias("miss")
        )
        .groupBy("node")
        .agg(F.min(struct("miss", "bin"))["bin"].alias("cut"))
        .toArrow()
    )
