"""Joins for skewed keys and for tables too wide to shuffle."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from shelfmark.distributed.sizes import (
    materialize_if_derived,
    is_small,
    get_table_sizes,
)
from shelfmark.workspace import materialize, materialize_with_count

# A key with more rows than this is hot, and is split across tasks in chunks of about this size.
HOT_KEY_ROWS = 100_000
# Expected number of sampled rows for a key at the hot-key threshold.
SAMPLED_PER_HOT_KEY = 100
# Maximum number of keys salted per join. Any remaining key has under 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Maximum number of keys per broadcast.
MAX_BROADCAST_KEYS = 2_000_000
# Above FEW_KEYS keys, only prefilter tables at least MIN_TABLE_RATIO times the keys' size in bytes.
FEW_KEYS, MIN_TABLE_RATIO = 100_000, 20
# Maximum number of source files listed in one query plan.
MAX_WAVE_FILES = 10_000


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join that salts the hot keys of ``df``, under any session config.

    A sampling job detects hot keys. Their rows are salted with a hash of the row, which is
    deterministic across task retries, and matching ``lookup_df`` rows are replicated for every salt.
    Without hot keys this is a plain join, whose partitioning a downstream aggregation can reuse.
    """
    keys = _as_list(on)
    if is_small(df):
        return df.join(lookup_df, keys, how)
    df = materialize_if_derived(df)
    if not (hot_keys := _estimate_hot_keys(df, keys)):
        return df.join(lookup_df, keys, how)

    def is_hot(side_df: DataFrame) -> Column:
        return expr(
            f"{_key_hash_sql(side_df, keys)} IN ({', '.join(map(str, hot_keys))})"
        )

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = min(-(-max(hot_keys.values()) // HOT_KEY_ROWS), 4 * num_partitions)
    row_salt = when(is_hot(df), pmod(F.hash(*df.columns), num_salts)).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot(lookup_df), num_salts - 1).otherwise(0))
    return (
        df.withColumn("_salt", row_salt)
        .join(lookup_df.withColumn("_salt", explode(all_salts)), [*keys, "_salt"], how)
        .drop("_salt")
    )


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a filter matching the hot keys found by sampling, or ``None`` if there are none."""
    hot_keys = _estimate_hot_keys(df, keys)
    return expr(_key_hash_sql(df, keys)).isin(list(hot_keys)) if hot_keys else None


def prefilter(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if the keys are few enough to broadcast, else return ``df``.

    This saves a downstream join or aggregation from shuffling a large table for only a few rows.
    Key sets that are large relative to the table would save little, and pass through the driver.
    """
    keys = _as_list(on)
    if is_small(df):
        return df
    distinct_keys, key_count = materialize_with_count(keys_df.select(*keys).distinct())
    if key_count > MAX_BROADCAST_KEYS:
        return df
    if key_count > FEW_KEYS and sum(
        get_table_sizes(distinct_keys)
    ) * MIN_TABLE_RATIO > sum(get_table_sizes(df)):
        return df
    join_condition = [df[key].eqNullSafe(distinct_keys[key]) for key in keys]
    return df.join(broadcast(distinct_keys), join_condition, "left_semi")


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a much larger ``table``, prefiltering the table to reduce the shuffle."""
    if not is_small(table):
        df = materialize_if_derived(df)
    return skew_join(df, prefilter(table, df, on), on, how)


def join_and_transform_wide(
    wide_df: DataFrame,
    keys_df: DataFrame,
    on: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Inner-join with ``keys_df`` and apply ``transform`` in the tasks that scan ``wide_df``.

    ``transform`` must operate row by row. It only receives matching rows.
    """
    first, *rest = map(transform, broadcast_join_in_batches(wide_df, keys_df, on))
    return reduce(DataFrame.union, map(materialize, [first, *rest])) if rest else first


def broadcast_join_in_batches(
    wide_df: DataFrame, keys_df: DataFrame, on: str
) -> Iterator[DataFrame]:
    """Yield the inner join with a narrow ``keys_df`` in batches, without shuffling ``wide_df``.

    Each batch broadcasts a bounded subset of ``keys_df``. If several are needed, a scan of the join
    key locates the Parquet file of every match, and each batch reads only its own files. Run the
    batches sequentially. At least one is always yielded.
    """
    keys_df, key_count = materialize_with_count(
        keys_df.withColumn("_wanted", lit(True))
    )
    if key_count <= MAX_BROADCAST_KEYS:
        yield _broadcast_join_wide(wide_df, keys_df, on)
        return

    source = _source_file(
        wide_df, on, fallback_sources=2 * key_count // MAX_BROADCAST_KEYS + 1
    )
    key_locations = materialize(
        wide_df.select(on, source.alias("_source")).distinct().join(keys_df, on)
    )
    for batch in _batch_files(
        key_locations.groupBy("_source").count().orderBy("_source").toLocalIterator()
    ):
        batch_keys = key_locations.filter(col("_source").isin(list(batch))).drop(
            "_source"
        )
        # A single file with too many matches to broadcast is read once per chunk of keys.
        num_chunks = max(-(-sum(batch.values()) // MAX_BROADCAST_KEYS), 1)
        for chunk in range(num_chunks):
            chunk_keys = batch_keys.filter(
                pmod(xxhash64(*batch_keys.columns), num_chunks) == chunk
            )
            yield _broadcast_join_wide(
                wide_df.filter(source.isin(list(batch))), chunk_keys, on
            )


def _batch_files(files: Iterable[tuple[str, int]]) -> Iterator[dict[str, int]]:
    """Group ``(file, match count)`` pairs into batches, holding one batch in memory at a time."""
    batch, remaining_capacity = {}, MAX_BROADCAST_KEYS
    for name, match_count in files:
        if batch and (match_count > remaining_capacity or len(batch) == MAX_WAVE_FILES):
            yield batch
            batch, remaining_capacity = {}, MAX_BROADCAST_KEYS
        batch[name] = match_count
        remaining_capacity -= match_count
    yield batch


def _broadcast_join_wide(wide_df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    # Make the wide columns depend on a materialized flag from the broadcast side. Otherwise Spark
    # would push later filters on them, which may decode or search a whole file, below the join.
    payload = {
        name: when(col("_wanted"), col(name)) for name in wide_df.columns if name != on
    }
    return wide_df.join(broadcast(keys_df), on).withColumns(payload).drop("_wanted")


def _source_file(df: DataFrame, on: str, fallback_sources: int) -> Column:
    """Return each row's source file path, or a hash bucket of its key if there is no file metadata."""
    try:
        return df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return pmod(xxhash64(on), fallback_sources)


def _estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its estimated row count. Bad estimates only affect performance."""
    sample_interval = max(HOT_KEY_ROWS // SAMPLED_PER_HOT_KEY, 1)
    sample = df.selectExpr(f"{_key_hash_sql(df, keys)} AS key").sample(
        1 / sample_interval, seed=0
    )
    estimates = sample.groupBy("key").agg((count("*") * sample_interval).alias("rows"))
    hot_keys_df = estimates.filter(col("rows") > HOT_KEY_ROWS).orderBy(desc("rows"))
    return dict(hot_keys_df.take(MAX_HOT_KEYS))


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes the keys, casting integers to bigint so that equal keys hash the same."""
    key_exprs = (
        (
            f"bigint(`{key}`)"
            if isinstance(df.schema[key].dataType, IntegralType)
            else f"`{key}`"
        )
        for key in keys
    )
    return f"xxhash64({', '.join(key_exprs)})"
