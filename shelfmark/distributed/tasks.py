"""Run Python on executors for work that SQL can't express: file I/O and subprocesses."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shelfmark

# An output batch is flushed to Spark as soon as it reaches either limit.
BATCH_ROWS = 10_000
BATCH_BYTES = 16 * 1024 * 1024


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but expensive-to-process rows across the whole cluster.

    Adaptive query execution would coalesce them into a few tasks because of their size. It preserves
    a shuffle that has an explicit partition count and differs from the previous one.
    """
    return df.repartition(_task_count(df), xxhash64(*keys))


def repartition_sorted_ranges(df: DataFrame, *keys: str) -> DataFrame:
    """Like ``spread``, but range-partition and sort so that tasks can read files in storage order.

    Sampling the range boundaries requires an extra scan of ``df``.
    """
    return df.repartitionByRange(_task_count(df), *keys).sortWithinPartitions(*keys)


def _task_count(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return min(max(shuffle_partitions, cores), 4 * cores)


def map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results. See ``map_partitions``."""
    return map_partitions(
        df, lambda rows: (result for row in rows for result in func(row)), schema
    )


def map_partitions(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, exchanging rows in Arrow batches of bounded size.

    A task is retried if its executor is lost, so the side effects of ``func`` must be idempotent.
    """
    # Pickle by value so that executors don't need this package installed.
    cloudpickle.register_pickle_by_value(shelfmark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        buffer, buffer_size = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffer_size += sum(
                len(value)
                for value in result.values()
                if isinstance(value, (bytes, str))
            )
            if len(buffer) >= BATCH_ROWS or buffer_size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
