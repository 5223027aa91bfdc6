"""Scrub the store incrementally to detect corruption that leaves file size and mtime unchanged.

A large store can't be fully scanned between two cycles, so catalogued files are verified in id
order, in batches of roughly equal byte size. Each batch's results are committed with its last id as
a checkpoint. The next run resumes from the checkpoint, whether this one hit its limit or crashed,
and starts a new pass after the last file. Files added mid-pass have higher ids, so none is skipped.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shelfmark.distributed.joins import lookup_join, skew_join
from shelfmark.distributed.ordering import add_running_total
from shelfmark.plans.site import Site
from shelfmark.schemas import BODY_FACTS, DAMAGED_FILES, FILES
from shelfmark.sources.content import ContentStore
from shelfmark.sources.store import Transaction
from shelfmark.workspace import materialize, materialize_with_count

BATCH_BYTES = 1 << 40
# Per-file overhead used to size batches: opening a file takes as long as reading this many bytes.
FILE_BYTES = 1 << 16

_CHECKPOINT_KEY = "patrolled_to"


def patrol(
    site: Site,
    content_store: ContentStore,
    batch_bytes: int = BATCH_BYTES,
    max_waves: int | None = None,
) -> DataFrame:
    """Verify the next ``max_waves`` batches of files, by default the rest of the current pass.

    Returns the ``ContentStore.verify`` results for those files. Files that aren't ``ok`` stay in
    ``DAMAGED_FILES`` until a later pass finds them valid. Their stored metadata is also updated or
    deleted, so the next download fetches them again. Bodies are never modified.
    """
    if batch_bytes < 1 or (max_waves is not None and max_waves < 1):
        raise ValueError("A patrol takes at least one wave of at least one byte.")
    checkpoint = get_patrol_checkpoint(site)
    files = site.state.read(FILES).filter(_in_id_range("id", checkpoint, None))
    bounds = [
        checkpoint,
        *_get_batch_end_ids(files, content_store, batch_bytes)[:-1],
        None,
    ]
    batch_results = []
    for lower, upper in list(pairwise(bounds))[:max_waves]:
        verified = materialize(
            content_store.verify(files.filter(_in_id_range("id", lower, upper)))
        )
        damaged, damaged_count = materialize_with_count(
            verified.filter("status != 'ok'")
        )
        with site.state.begin() as txn:
            outside_batch = txn.read(DAMAGED_FILES).filter(
                ~_in_id_range("file_id", lower, upper)
            )
            txn.replace(DAMAGED_FILES, outside_batch.unionByName(damaged))
            if damaged_count and txn.has(BODY_FACTS):
                _update_damaged_metadata(txn, damaged)
            txn.marks[_CHECKPOINT_KEY] = upper
        batch_results.append(verified)
    return reduce(DataFrame.union, batch_results)


def get_patrol_checkpoint(site: Site) -> int | None:
    """Return the last file id verified in the current pass, or ``None`` between passes."""
    return site.state.snapshot().marks.get(_CHECKPOINT_KEY)


def _in_id_range(column: str, lower: int | None, upper: int | None) -> Column:
    above_lower = lit(True) if lower is None else col(column) > lower
    return above_lower if upper is None else above_lower & (col(column) <= upper)


def _get_batch_end_ids(
    files: DataFrame, content_store: ContentStore, batch_bytes: int
) -> list[int]:
    """Return each batch's last id. A batch ends at the file that brings it to ``batch_bytes``."""
    sizes = skew_join(
        files, content_store.facts_of(files, "size_bytes"), "stored_path", "left"
    )
    weights = materialize(
        sizes.selectExpr(
            "0 AS store", "id", f"coalesce(size_bytes, 0) + {FILE_BYTES} AS weight"
        )
    )
    totals = add_running_total(weights, ["store"], ["id"], col("weight"), "so_far")
    end_ids = totals.groupBy(expr(f"(so_far - weight) DIV {batch_bytes}")).agg(
        F.max("id")
    )
    return sorted(
        end_id for _, end_id in end_ids.collect()
    )  # ~100 rows for 100 TB by default.


def _update_damaged_metadata(txn: Transaction, damaged: DataFrame) -> None:
    """Update the hash and size of corrupt bodies, and delete the metadata of missing ones."""
    paths = txn.files.selectExpr("id AS file_id", "stored_path")
    affected = materialize(
        lookup_join(damaged, paths, "file_id").dropDuplicates(["stored_path"])
    )
    metadata = txn.read(BODY_FACTS).drop("actual_hash", "size_bytes")
    txn.delete(BODY_FACTS, affected)
    txn.append(
        BODY_FACTS,
        lookup_join(affected.filter("status = 'mismatch'"), metadata, "stored_path"),
    )
