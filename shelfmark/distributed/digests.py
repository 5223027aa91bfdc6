"""SHA-256 over the sorted strings of groups that are too large to fit in memory."""

import hashlib
from collections.abc import Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmark.distributed.ordering import sort_with_partition_offsets
from shelfmark.distributed.tasks import BATCH_ROWS

# Number of consecutive strings concatenated into one binary chunk.
RUN_TEXTS = 256


def sorted_text_digest(df: DataFrame, keys: Sequence[str], text: Column) -> DataFrame:
    """Compute the ``digest`` of each group's non-null ``text`` values, concatenated in byte order.

    Groups with only null values are omitted. Sorting and chunking are distributed. SHA-256 is
    inherently sequential, so a single task then hashes each group's chunks, in constant memory and
    limited by hash throughput.
    """
    texts = df.select(*keys, text.alias("_text")).where("_text IS NOT NULL")
    chunks = (
        sort_with_partition_offsets(texts, [*keys, "_text"])
        .groupBy(*keys, "_slice", floor(col("_offset") / RUN_TEXTS).alias("_run"))
        .agg(expr("binary(array_join(sort_array(collect_list(_text)), '')) AS _bytes"))
    )
    return concat_digest(chunks, keys, ["_slice", "_run"], "_bytes")


def concat_digest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    piece: str,
    separator: bytes = b"",
) -> DataFrame:
    """Compute each group's ``digest`` of ``piece`` concatenated by ``order``, in constant memory."""
    schema = df.selectExpr(*keys, "'' AS digest").schema
    arrow_schema = to_arrow_schema(schema)

    def digest_groups(rows):
        for group_key, group_rows in groupby(
            rows, lambda row: {key: row[key] for key in keys}
        ):
            digest = hashlib.sha256(next(group_rows)[piece])
            for row in group_rows:
                digest.update(separator + row[piece])
            yield {**group_key, "digest": digest.hexdigest()}

    def digest_partition(batches):
        results = digest_groups(row for batch in batches for row in batch.to_pylist())
        for result_batch in batched(results, BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(result_batch), arrow_schema)

    binary_df = df.select(*keys, *order, col(piece).cast("binary"))
    sorted_df = binary_df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_df.mapInArrow(digest_partition, schema)
