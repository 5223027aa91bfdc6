"""Estimate the cost of evaluating a DataFrame from its logical plan, without running a job."""

import re

from pyspark.sql import DataFrame

from shelfmark.workspace import materialize

# Tables up to this size fit in one task, so hot-key and group-size checks are skipped.
SMALL_TABLE_BYTES = 4 << 20

_SHUFFLING_STEP = re.compile(
    r"^[ :+-]*(Join|Aggregate|Deduplicate|Window) ", re.MULTILINE
)


def is_small(df: DataFrame) -> bool:
    """Return whether all source tables of ``df`` are small, based on file sizes."""
    return all(size <= SMALL_TABLE_BYTES for size in get_table_sizes(df))


def get_table_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each source table of ``df``, based on file sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    ]


def materialize_if_derived(df: DataFrame) -> DataFrame:
    """Materialize ``df`` only if its plan has a join, aggregation, deduplication or window."""
    plan = df._jdf.queryExecution().analyzed().toString()
    return materialize(df) if _SHUFFLING_STEP.search(plan) else df
