"""Manage scratch space on the cluster's shared storage and run independent steps in parallel."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, lru_cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfmark.filesystem import (
    get_hadoop_filesystem,
    hadoop_path,
    read_parquet_row_count,
)

# Folders are only read after their write returns, so the _SUCCESS marker is unnecessary.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

MAX_DRIVER_READ_FILES = 16

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_HEX_COLUMN_PATTERN = re.compile(r"(_hash|stored_path|target_path):string")

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may do without one: a temporary folder on one machine of a cluster is
    invisible to the others and is lost with it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='shelfmark-')}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    app_id = spark.sparkContext.applicationId
    folder = (
        f"{get_shared_folder(spark)}/shelfmark-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )
    if (scratch_folders := _scoped_scratch_folders.get()) is not None:
        scratch_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so recurring jobs don't leak them.

    Only committed tables outlive the block. If it raises, its folders are kept for debugging.
    """
    scratch_folders: list[str] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
    for folder in scratch_folders:
        path = hadoop_path(spark, folder)
        get_hadoop_filesystem(spark, path).delete(path, True)


def choose_compression_codec(rows: DataFrame) -> str | None:
    """Return ``"zstd"`` if ``rows`` has hex hash columns, or ``None`` to use the session's codec.

    Hex hashes make up most of a catalogue's size. Zstandard halves them; Snappy doesn't shrink them.
    """
    return "zstd" if _HEX_COLUMN_PATTERN.search(rows.schema.simpleString()) else None


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    The copy survives executor loss, truncates the lineage, and gives Spark accurate size statistics.
    It is read in the ``reader`` session, which defaults to the session that wrote it.
    """
    folder = new_scratch_folder(rows.sparkSession, "step")
    rows.write.options(**NO_SUCCESS_MARKER).parquet(
        folder, compression=choose_compression_codec(rows)
    )
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(folder)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` on shared storage and have Spark delete the upstream shuffle files.

    Otherwise those files would fill the executors' disks until a later garbage collection.
    """
    return materialize(with_shuffle_cleanup(rows), rows.sparkSession)


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return ``rows`` for use in a single action, after which Spark deletes its shuffle files."""
    return with_spark_conf(rows, _SHUFFLE_CLEANUP_KEY, "true")


def with_spark_conf(rows: DataFrame, name: str, value: str) -> DataFrame:
    """Return ``rows`` in a cloned session with one config override. Other jobs are unaffected."""
    parent = rows.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    child = _get_cloned_session(parent, name, value)
    target_conf = parent.conf.getAll | {name: value}
    current_conf = child.conf.getAll
    for key in current_conf.keys() - target_conf.keys():
        child.conf.unset(key)
    for key, conf_value in target_conf.items() - current_conf.items():
        child.conf.set(key, conf_value)
    rows.createGlobalTempView(view)
    try:
        return child.table(f"{parent.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        parent.catalog.dropGlobalTempView(view)


@lru_cache(maxsize=8)
def _get_cloned_session(parent: SparkSession, name: str, value: str) -> SparkSession:
    """Return a cached session per config override, as creating one costs more than a small step."""
    return parent.newSession()


def materialize_with_count(
    rows: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with ``materialize_fn`` and return the result and its row count.

    An empty result gets ``limit(0)`` so the optimiser can prune the joins and scans that depend on it.
    """
    materialized = materialize_fn(rows)
    count = count_parquet_rows(materialized)
    return materialized if count else materialized.limit(0), count


def count_parquet_rows(df: DataFrame) -> int:
    """Count the rows of an unfiltered Parquet scan. Reading a few footers is faster than a job.

    An ``Observation`` on the write would also work, but in Spark 4.1 it makes the session unusable
    for MLlib models.
    """
    files = df.inputFiles()
    if len(files) > MAX_DRIVER_READ_FILES:
        return df.count()
    return sum(read_parquet_row_count(df.sparkSession, url) for url in files)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Submit the Spark jobs of independent steps concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
