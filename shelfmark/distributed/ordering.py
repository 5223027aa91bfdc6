"""Row numbers, running totals and lagged values that never put a large group in one task.

A window function sorts each group in a single task. That is cheapest for small groups, so it is
used when a count shows that all groups are small. Otherwise the rows are range-partitioned, the
window runs within each partition, and each group's carry-over from earlier partitions is added.

The sort columns must be unique within a group so that task retries are deterministic.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfmark.distributed.groups import any_large_group
from shelfmark.distributed.sizes import is_small
from shelfmark.workspace import materialize, materialize_with_count

# Maximum number of rows per group to sort in a single task.
MAX_GROUP_ROWS = 200_000

# monotonically_increasing_id() stores the position within the partition in the lowest 33 bits.
_POSITION_MASK = (1 << 33) - 1

SortOrder = Sequence[Column | str]


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group has more rows than one task should sort. Triggers a count job."""
    return any_large_group(df, keys, count("*") > MAX_GROUP_ROWS)


def global_sort(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally. Small tables are coalesced to avoid the sampling and shuffle jobs."""
    partitioned_df = df.coalesce(1) if is_small(df) else df.repartitionByRange(*order)
    return partitioned_df.sortWithinPartitions(*order)


def sort_with_partition_offsets(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally, adding each row's partition id (``_slice``) and ``_offset`` within it.

    Every query resamples the range boundaries, so materialize the result to read it more than once.
    """
    return _with_partition_offsets(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
    )


def _with_partition_offsets(sorted_df: DataFrame) -> DataFrame:
    offset = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return sorted_df.withColumns({"_slice": spark_partition_id(), "_offset": offset})


def add_row_number(
    df: DataFrame, order: SortOrder, name: str, after: int = 0
) -> DataFrame:
    """Number all rows without gaps, starting at ``after + 1``."""
    sorted_df, row_count = materialize_with_count(
        _with_partition_offsets(global_sort(df, order))
    )
    start = lit(after + 1)
    if (
        row_count and len(sorted_df.inputFiles()) > 1
    ):  # A single file means a single partition.
        sizes = dict(
            sorted_df.groupBy("_slice").count().collect()
        )  # One row per partition.
        starts = accumulate(
            (sizes.get(i, 0) for i in range(max(sizes))), initial=after + 1
        )
        start = lit(list(starts))[col("_slice")]
    return sorted_df.withColumn(name, start + col("_offset")).drop("_slice", "_offset")


def add_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str,
    split: bool | None = None,
) -> DataFrame:
    """Number the rows of each group from 1. Pass ``split`` if group sizes are already known."""
    return add_running_total(df, keys, order, lit(1), name, split)


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    name: str,
    split: bool | None = None,
) -> DataFrame:
    """Add the cumulative sum of a non-null ``value`` per group, including the current row."""
    return _aggregate_preceding_rows(
        df, keys, order, value, F.sum, F.sum("_value"), split
    ).selectExpr(
        *df.columns, f"_value + coalesce(_earlier, 0) + coalesce(_carried, 0) AS {name}"
    )


def add_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    name: str,
    split: bool | None = None,
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows in each row's group."""
    last_in_partition = expr("max_by(_value, if(_value IS NULL, NULL, _offset))")
    aggregated_df = _aggregate_preceding_rows(
        df,
        keys,
        order,
        value,
        lambda c: last(c, ignorenulls=True),
        last_in_partition,
        split,
    )
    return aggregated_df.selectExpr(
        *df.columns, f"coalesce(_earlier, _carried) AS {name}"
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    agg_func: Callable[[str], Column],
    partition_agg: Column,
    split: bool | None,
) -> DataFrame:
    """Aggregate ``value`` over the preceding rows in each group.

    ``_earlier`` covers rows in the same partition and ``_carried`` covers earlier partitions.
    """
    if split is None:
        split = has_large_group(df, keys)
    value_df = df.withColumn("_value", value)
    if not split:
        preceding_agg = agg_func("_value").over(_preceding_rows_window(keys, order))
        return value_df.withColumns({"_earlier": preceding_agg, "_carried": lit(None)})

    sorted_df = materialize(sort_with_partition_offsets(value_df, [*keys, *order]))
    partition_keys = [*keys, "_slice"]
    # Only a partition's first group can start in an earlier one: at most one row per partition.
    carryover_df = (
        sorted_df.groupBy(*partition_keys)
        .agg(partition_agg.alias("_value"))
        .select(
            *partition_keys,
            agg_func("_value")
            .over(_preceding_rows_window(keys, ["_slice"]))
            .alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    preceding_agg = agg_func("_value").over(
        _preceding_rows_window(partition_keys, ["_offset"])
    )
    return sorted_df.withColumn("_earlier", preceding_agg).join(
        broadcast(carryover_df), partition_keys, "left"
    )


def _preceding_rows_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
