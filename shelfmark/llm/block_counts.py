"""Compute corpus-wide key counts and return them to the document blocks that need them.

Each block sends its distinct keys and local counts to the shards that own those keys. Each shard
sums the counts and responds to every block with its totals, so no task holds the full count table.

A message batches all keys from one block to one shard, sorted and compressed. This takes a third
of the bytes and a fraction of the time of one row per key. To keep messages large at any corpus
size, each sender targets at most ``FAN_OUT`` shards. If more are needed, relays act as combiners:
they merge messages from many blocks and forward them to shards with narrower key ranges. Even a
hot key that appears in every block therefore reaches its shard only a few hundred times.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from shelfmark.llm.arrays import unique_with_inverse, pack, unpack
from shelfmark.llm.batches import (
    Batches,
    arrow_schema,
    map_partitions,
    iter_sorted_groups,
)
from shelfmark.workspace import settle

# Approximate maximum entries per shard or relay. Determines how many of each are used.
ENTRIES_PER_SHARD = 2_000_000
FAN_OUT = 256
# Above this many blocks or shards, each task processes several sequentially.
MAX_TASKS = 1 << 17

_MESSAGES = "block long, shard long, keys binary, counts binary"
_ANSWERS = "block long, shard long, totals binary, counted_keys long"

LocalCounts = Callable[[dict], tuple[np.ndarray, np.ndarray]]


class Totals(NamedTuple):
    """The responses to each ``block`` (``answers``) and those from the final aggregation stage."""

    answers: DataFrame
    final_answers: DataFrame

    def distinct_keys(self) -> int:
        """Return the number of keys with a positive total."""
        per_shard = self.final_answers.select("shard", "counted_keys").distinct()
        return per_shard.groupBy().sum("counted_keys").first()[0] or 0


def exchange_counts(
    blocks: DataFrame, local_counts: LocalCounts, entries: int
) -> Totals:
    """Sum counts across all blocks. Use :func:`read_totals` to decode a block's responses.

    ``local_counts`` returns the sorted, distinct 64-bit hashes for a row of ``blocks`` and their
    counts, which may be zero. ``entries`` is an upper bound on the total number of those hashes.
    For multiple counters per hash, return one matrix row each and use :func:`read_multi_totals`.
    """
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    n_shards = max(min(parallelism, FAN_OUT), -(-entries // ENTRIES_PER_SHARD))
    n_ranges = min(n_shards, FAN_OUT)

    def emit_requests(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for row_idx in range(len(batch)):
                (block,) = batch.slice(row_idx, 1).to_pylist()
                yield _build_requests(block["block"], *local_counts(block), n_ranges)

    return _resolve_requests(
        map_partitions(blocks, emit_requests, _MESSAGES), n_ranges, n_shards
    )


def read_totals(answers: pa.Table) -> np.ndarray:
    """Decode one block's responses into totals, in key order."""
    return read_multi_totals(answers, 1)[0]


def read_multi_totals(answers: pa.Table, n_counters: int) -> np.ndarray:
    """Decode one block's responses into one row of totals per counter, in key order."""
    packed = answers.sort_by("shard")["totals"].to_pylist()
    shard_totals = (unpack(payload).reshape(n_counters, -1) for payload in packed)
    return np.hstack([np.empty((n_counters, 0), np.uint64), *shard_totals]).view(
        np.int64
    )


def repartition_and_group(df: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by ``key`` with as many tasks as groups, since rows are small but costly to process."""
    return df.repartition(_task_count(n_groups), key).groupBy(key)


def _task_count(n_groups: int) -> int:
    return min(max(n_groups, 1), MAX_TASKS)


def _resolve_requests(messages: DataFrame, n_ranges: int, n_shards: int) -> Totals:
    """Resolve requests sent to ``n_ranges`` key ranges, using relays if there are more shards."""
    if n_ranges == n_shards:
        answers = settle(
            map_groups(messages, "shard", n_shards, _reduce_shard, _ANSWERS)
        )
        return Totals(answers, answers)

    n_relays = -(-n_shards // n_ranges)
    n_next_ranges = min(n_ranges * FAN_OUT, n_shards)
    relay_col = expr(f"shard * {n_relays} + pmod(xxhash64(block), {n_relays})")
    relay_df = settle(messages.withColumn("relay", relay_col))
    schema = arrow_schema(_ANSWERS)

    def forward_requests(relay_id: int, requests: pa.RecordBatch) -> dict:
        keys, counts, _ = _merge_counts(requests)
        return _build_requests(relay_id, keys, counts, n_next_ranges)

    def scatter_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        _, counts, key_indices = _merge_counts(requests)
        return pa.table(
            _build_responses(
                requests, read_multi_totals(responses, len(counts)), key_indices
            ),
            schema,
        )

    next_stage = _resolve_requests(
        map_groups(relay_df, "relay", n_shards, forward_requests, _MESSAGES),
        n_next_ranges,
        n_shards,
    )
    cogrouped = repartition_and_group(relay_df, "relay", n_shards).cogroup(
        repartition_and_group(next_stage.answers, "block", n_shards)
    )
    return next_stage._replace(
        answers=settle(cogrouped.applyInArrow(scatter_responses, _ANSWERS))
    )


def map_groups(
    df: DataFrame,
    key: str,
    n_groups: int,
    func: Callable[[int, pa.RecordBatch], dict],
    ddl: str,
) -> DataFrame:
    def process_partition(batches: Batches) -> Iterator[dict]:
        for group_id, group in iter_sorted_groups(batches, key):
            yield func(group_id, pa.concat_batches(list(group)))

    # Group ids are dense, so partition by id. Hash partitioning would leave a third of tasks idle.
    partitioned = df.repartitionById(_task_count(n_groups), col(key).cast("int"))
    return map_partitions(partitioned.sortWithinPartitions(key), process_partition, ddl)


def _build_requests(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> dict:
    # Keys are sorted and range-partitioned, so each shard's keys form a contiguous slice.
    shard_ids, starts = np.unique((keys >> 32) * n_shards >> 32, return_index=True)
    spans = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    return {
        "block": np.full(len(spans), sender_id),
        "shard": shard_ids.astype(np.int64),
        "keys": [pack(np.diff(keys[span], prepend=np.uint64(0))) for span in spans],
        "counts": [pack(counts[..., span].ravel()) for span in spans],
    }


def _merge_counts(
    messages: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, one row of sums per counter, and each message's key indices."""
    keys = [np.cumsum(unpack(deltas.as_py())) for deltas in messages["keys"]]
    distinct_keys, key_indices = unique_with_inverse(keys)
    n_counters = len(unpack(messages["counts"][0].as_py())) // len(keys[0])
    sums = np.zeros((n_counters, len(distinct_keys)), np.uint64)
    for packed, indices in zip(messages["counts"], key_indices):
        for row, counts in zip(sums, unpack(packed.as_py()).reshape(n_counters, -1)):
            row[indices] += counts
    return distinct_keys, sums, key_indices


def _reduce_shard(_shard: int, messages: pa.RecordBatch) -> dict:
    return _build_responses(messages, *_merge_counts(messages)[1:])


def _build_responses(
    messages: pa.RecordBatch | pa.Table, totals: np.ndarray, key_indices: list
) -> dict:
    return {
        "block": messages["block"],
        "shard": messages["shard"],
        "totals": [
            pack(totals.take(indices, axis=1).ravel()) for indices in key_indices
        ],
        "counted_keys": np.full(len(messages), np.count_nonzero(totals.any(axis=0))),
    }
