"""A data source that reads files of any size as numbered blocks, partitioned by byte range.

Spark's ``binaryFile`` source returns one row per file, so each file is read by one task and limited
to 2 GB. Spark's file sources also hold the full file listing on the driver. Here the executors list
the directory tree and write a *plan*, with one folder of block ranges per partition. Query planning
only lists those folders.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

import shelfmark
from shelfmark.distributed.ordering import add_running_total
from shelfmark.functions.hashing import BLOCK_BYTES
from shelfmark.sources.folders import list_files, open_task_url, task_url
from shelfmark.workspace import new_scratch_folder

PARTITION_BYTES = 32 * BLOCK_BYTES
# Fixed overhead added to each range's size, which limits the number of tiny files per partition.
OPEN_COST_BYTES = 16 << 10

_BLOCK_SCHEMA = pa.schema(
    {"stored_path": pa.string(), "block_no": pa.int32(), "block": pa.binary()}
)


def read_blocks(
    spark: SparkSession,
    root: str,
    block_bytes: int = BLOCK_BYTES,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read all files under ``root`` as (``stored_path``, ``block_no``, ``block``) rows.

    Paths are relative to ``root``. An empty file yields one empty block. The result is the input to
    :func:`shelfmark.operators.bodies.hash_numbered_blocks`.
    """
    plan_dir = new_scratch_folder(spark, "block-plan")
    ranges = _partition_block_ranges(
        list_files(spark, root), block_bytes, partition_bytes
    )
    ordered = ranges.repartition("part").sortWithinPartitions(
        "part", "relative_path", "first"
    )
    ordered.write.partitionBy("part").parquet(plan_dir)

    cloudpickle.register_pickle_by_value(shelfmark)
    spark.dataSource.register(FileBlocksDataSource)
    reader = spark.read.options(plan=task_url(plan_dir), block_bytes=block_bytes)
    return reader.load(task_url(root), FileBlocksDataSource.name())


def _partition_block_ranges(
    files: DataFrame, block_bytes: int, partition_bytes: int
) -> DataFrame:
    """Split files into block ranges [``first``, ``stop``) and assign each a partition, ``part``."""
    blocks_per_range = max(partition_bytes // block_bytes, 1)
    last_block = f"greatest(size_bytes - 1, 0) DIV {block_bytes}"
    ranges = files.selectExpr(
        "0 AS tree",
        "relative_path",
        "size_bytes",
        f"explode(sequence(bigint(0), {last_block}, {blocks_per_range})) AS first",
    )
    cost = f"least(size_bytes - first * {block_bytes} + {OPEN_COST_BYTES}, {partition_bytes})"
    totals = add_running_total(
        ranges, ["tree"], ["relative_path", "first"], expr(cost), "so_far"
    )
    return totals.selectExpr(
        "relative_path",
        "first",
        f"least(first + {blocks_per_range}, {last_block} + 1) AS stop",
        f"(so_far - {cost}) DIV {partition_bytes} AS part",
    )


class FileBlocksDataSource(DataSource):
    """The ``file_blocks`` format, which reads the ranges in a ``plan`` from ``read_blocks``."""

    @classmethod
    def name(cls) -> str:
        return "file_blocks"

    def schema(self) -> str:
        return "stored_path string, block_no int, block binary"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BlockReader(
            *open_task_url(self.options["path"]),
            *open_task_url(self.options["plan"]),
            int(self.options.get("block_bytes", BLOCK_BYTES)),
        )


@dataclass
class _BlockReader(DataSourceReader):
    """Reads one partition per plan folder, covering part of a large file or many small files."""

    files: fs.FileSystem
    base: str
    plan_files: fs.FileSystem
    plan: str
    block_bytes: int

    def partitions(self) -> list[InputPartition]:
        entries = self.plan_files.get_file_info(fs.FileSelector(self.plan))
        partition_dirs = [
            info.path for info in entries if info.base_name.startswith("part=")
        ]
        partition_dirs.sort(key=lambda path: int(path.rpartition("=")[2]))
        return list(map(InputPartition, partition_dirs))

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark passes None when there are no partitions.
            return
        batch, batch_bytes = [], 0
        for row in pq.read_table(
            partition.value, filesystem=self.plan_files
        ).to_pylist():
            path = row["relative_path"]
            with self.files.open_input_file(f"{self.base}/{path}") as source:
                for block_no in range(row["first"], row["stop"]):
                    offset = block_no * self.block_bytes
                    block = source.read_at(
                        min(self.block_bytes, source.size() - offset), offset
                    )
                    batch.append(
                        {"stored_path": path, "block_no": block_no, "block": block}
                    )
                    batch_bytes += len(block)
                    if batch_bytes >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(batch, _BLOCK_SCHEMA)
                        batch, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(batch, _BLOCK_SCHEMA)
