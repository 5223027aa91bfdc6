"""Run NumPy code on the executors over size-bounded batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import shelfmark

# Target batch sizes for tasks that aggregate counts and for row-level UDFs, respectively. A longer
# document is processed whole, never split.
BATCH_BYTES = 4 << 20
FUNCTION_BATCH_BYTES = 1 << 20
# Per-row overhead added to the text size, so that batches of empty texts are bounded too.
ROW_BYTES = 64

Batches = Iterator[pa.RecordBatch]

# Pickle this package by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(shelfmark)


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield dicts keyed by column name."""
    schema = arrow_schema(ddl)

    def run(batches: Batches) -> Batches:
        yield from (
            pa.RecordBatch.from_pydict(columns, schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(run, ddl)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    ddl: str,
    target_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches with about ``target_bytes`` of data in the ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, rebatch(batches, target_bytes)), ddl
    )


def apply_text_udf(
    func: Callable[[pa.Array], object], ddl: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It must return one value per input text."""
    result_type = to_arrow_type(DataType.fromDDL(ddl))

    def run(texts: pa.Array) -> pa.Array:
        batches = rebatch([pa.record_batch({"text": texts})], FUNCTION_BATCH_BYTES)
        results = [pa.array(func(batch["text"]), result_type) for batch in batches]
        _release_memory()
        return pa.chunked_array(results, result_type).combine_chunks()

    return arrow_udf(run, ddl)(text_or_empty(text))


def rebatch(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Regroup rows so that each batch ends with the row that brings its size to ``target_bytes``.

    Output batch boundaries depend only on the rows, not on how the input is batched.
    """
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        while len(batch):
            n_rows = np.searchsorted(np.cumsum(sizes), remaining_bytes) + 1
            buffered.append(batch[:n_rows])
            remaining_bytes -= sizes[:n_rows].sum()
            batch, sizes = batch[n_rows:], sizes[n_rows:]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Yield ``(value, batches)`` per group. Rows must be sorted by the integer column ``key``."""

    def split_by_key():
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            ):
                yield int(keys[start]), batch[start:stop]

    for value, group in groupby(split_by_key(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def _release_memory() -> None:
    """Release unused Arrow memory, so Python workers that Spark reuses don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
