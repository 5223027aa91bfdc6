"""Compute content hashes of plain files, splitting each large file across tasks.

A content hash is a digest of block digests, so tasks can hash block-aligned byte ranges and shuffle
only 32 bytes per block. Losing an executor means recomputing a range rather than a whole file.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator

from pyarrow import fs
from pyspark.sql import DataFrame

from shelfmark.distributed.digests import concat_digest
from shelfmark.distributed.tasks import (
    map_partitions,
    map_rows,
    spread,
    repartition_sorted_ranges,
)
from shelfmark.functions.hashing import BLOCK_BYTES
from shelfmark.sources.folders import inside, open_root
from shelfmark.workspace import materialize, materialize_with_count

# Maximum number of blocks that a task reads from a file as one range.
RANGE_BLOCKS = 32

_HASHED = (
    "id bigint, content_hash string, file string, size_bytes bigint, actual_hash string"
)


def hash_stored_files(
    requested: DataFrame,
    root: str,
    validator: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add size and ``actual_hash`` to each (``id``, ``content_hash``, ``file`` under ``root``).

    Both are null if the file is missing. If given, ``validator`` replaces ``materialize`` in order
    to fail on a hash mismatch. Each task then stops reading files after its first mismatch.
    """
    filesystem, base = open_root(root)
    range_bytes = RANGE_BLOCKS * BLOCK_BYTES
    fail_fast = validator is not None
    materialize_fn = validator or materialize

    def hash_small_files(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            path = row["file"] and inside(base, row["file"])
            if not path or not (info := filesystem.get_file_info(path)).is_file:
                yield row
            elif info.size > range_bytes:
                yield row | {"size_bytes": info.size}
            else:
                digest = hashlib.sha256(
                    _hash_blocks(filesystem, path, 0, info.size)
                ).hexdigest()
                yield row | {"size_bytes": info.size, "actual_hash": digest}
                if fail_fast and digest != row["content_hash"]:
                    return

    def hash_range(row: dict) -> Iterator[dict]:
        path = inside(base, row["file"])
        yield row | {
            "digests": _hash_blocks(filesystem, path, row["start"], row["stop"])
        }

    # Reading files in path order is fastest. A fail-fast run distributes them by id instead, so
    # that corruption confined to one folder is detected early.
    files = requested.select("id", "content_hash", "file")
    files = (
        spread(files, "id")
        if fail_fast
        else repartition_sorted_ranges(files, "file", "id")
    )
    hashed = materialize_fn(map_partitions(files, hash_small_files, _HASHED))
    is_large = "size_bytes IS NOT NULL AND actual_hash IS NULL"
    large_files, n_large = materialize_with_count(
        hashed.filter(is_large).drop("actual_hash")
    )
    if not n_large:
        return hashed

    ranges = (
        large_files.dropDuplicates(["file"])
        .selectExpr(
            "*", f"explode(sequence(bigint(0), size_bytes - 1, {range_bytes})) AS start"
        )
        .selectExpr(
            "file", "start", f"least(start + {range_bytes}, size_bytes) AS stop"
        )
    )
    range_digests = map_rows(
        spread(ranges, "file", "start"),
        hash_range,
        "file string, start bigint, digests binary",
    )
    file_digests = concat_digest(
        materialize(range_digests), ["file"], ["start"], "digests"
    )
    large_hashed = large_files.join(
        file_digests.withColumnRenamed("digest", "actual_hash"), "file"
    )
    return hashed.filter(f"NOT ({is_large})").unionByName(materialize_fn(large_hashed))


def _hash_blocks(files: fs.FileSystem, path: str, start: int, stop: int) -> bytes:
    with files.open_input_file(path) as source:
        return b"".join(
            hashlib.sha256(
                source.read_at(min(BLOCK_BYTES, stop - offset), offset)
            ).digest()
            for offset in range(start, stop, BLOCK_BYTES)
        )
