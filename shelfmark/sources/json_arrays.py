"""Read and write tables as single-file JSON arrays, which a web page can load from a fixed URL.

Spark serializes rows to part files in parallel. A single task then concatenates the parts without
parsing them. Each object is on its own line, so the file is splittable like any text file.
"""

import re
from collections.abc import Iterator, Mapping
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    inline,
    lit,
    ltrim,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from shelfmark.distributed.tasks import map_rows
from shelfmark.sources.folders import file_blocks, inside, open_root, write_draft
from shelfmark.workspace import NO_SUCCESS_MARKER, run_in_parallel, new_scratch_folder

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.txt")


def write_json_arrays(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str
) -> None:
    """Write each table to its path under ``root``, preserving row order and null fields.

    Each file is replaced atomically, and only after all new files are written. A failed write
    therefore leaves the old files in place, and the replacements happen in quick succession.
    """
    scratch_folder = new_scratch_folder(spark, "json")

    def write_part_files(name: str) -> None:
        element = concat(lit(","), to_json(struct("*"), {"ignoreNullFields": "false"}))
        writer = tables[name].select(element).write.options(**NO_SUCCESS_MARKER)
        writer.text(f"{scratch_folder}/{name}", compression="none")

    names = list(tables)
    run_in_parallel(spark, *(partial(write_part_files, name) for name in names))
    (parts_fs, parts_base), (output_fs, output_base) = open_root(
        scratch_folder
    ), open_root(root)

    def merge_part_files(_row):
        temp_paths = {}
        for name in names:
            path = inside(output_base, name)
            temp_paths[path] = write_draft(
                output_fs,
                path,
                _iter_json_array_bytes(parts_fs, inside(parts_base, name)),
            )
        for path, temp_path in temp_paths.items():
            output_fs.move(temp_path, path)
            yield {"path": path}

    map_rows(spark.range(1, numPartitions=1), merge_part_files, "path string").collect()


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file written by ``write_json_arrays``, failing if a record doesn't match ``schema``."""
    elements = spark.read.text(path).filter("value NOT IN ('[', ']')")
    parsed = from_json(ltrim("value", lit(",")), schema, {"mode": "FAILFAST"})
    return elements.select(inline(array(parsed)))


def _iter_json_array_bytes(filesystem: fs.FileSystem, folder: str) -> Iterator[bytes]:
    """Yield the part files' bytes in order, wrapped in brackets and without the leading comma."""
    part_files = sorted(
        (tuple(map(int, match.groups())), info.path)
        for info in filesystem.get_file_info(fs.FileSelector(folder))
        if (match := _PART_FILE_PATTERN.fullmatch(info.base_name))
    )
    blocks = (
        block for _, path in part_files for block in file_blocks(filesystem, path)
    )
    yield b"[\n" + next(blocks, b"")[1:]
    yield from blocks
    yield b"]\n"
