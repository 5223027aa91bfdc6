"""Finding out, before a plan is built, whether some groups are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, pmod, xxhash64

from shelfmark.distributed.joins import build_hot_key_filter
from shelfmark.distributed.sizes import is_small

# Large groups are named by their hash bucket, so at most this many numbers are ever collected.
BUCKETS = 1 << 14
# About the most different keys that one task is given to count.
TASK_KEYS = 500_000


def build_large_group_filter(
    rows: DataFrame, keys: Sequence[str], is_large: Column
) -> Column | None:
    """A filter that passes every large group whole, and few others; ``None`` if none is large.

    ``is_large`` is an aggregate over one group. Runs a job, unless the tables are small.
    """
    if is_small(rows):
        return None
    bucket = pmod(xxhash64(*keys), BUCKETS)
    buckets = (
        _find_large_groups(rows, keys, is_large).agg(collect_set(bucket)).first()[0]
    )
    return bucket.isin(buckets) if buckets else None


def any_large_group(rows: DataFrame, keys: Sequence[str], is_large: Column) -> bool:
    """Whether the aggregate ``is_large`` holds for some group of a table that isn't small."""
    return not is_small(rows) and not _find_large_groups(rows, keys, is_large).isEmpty()


def count_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each value of nearly unique ``keys`` with its ``count``, in tasks of bounded memory.

    An aggregate holds every key of its partition, first where the rows are read, which gains
    nothing if few repeat. So they are dealt out by their number before they are counted. Only hot
    keys, which are few, are counted where they are read.
    """
    rows = rows.select(*keys)
    if is_small(rows) or (total := rows.count()) <= TASK_KEYS:
        return rows.groupBy(*keys).count()
    is_hot = build_hot_key_filter(rows, keys)
    others = rows if is_hot is None else rows.filter(~is_hot)
    counts = others.repartition(-(-total // TASK_KEYS), *keys).groupBy(*keys).count()
    return (
        counts
        if is_hot is None
        else counts.union(rows.filter(is_hot).groupBy(*keys).count())
    )


def _find_large_groups(
    rows: DataFrame, keys: Sequence[str], is_large: Column
) -> DataFrame:
    return rows.groupBy(*keys).agg(is_large.alias("_is_large")).filter("_is_large")
