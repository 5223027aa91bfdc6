"""Pack documents into fixed-length training sequences, ordered by document id.

The corpus is range-partitioned into runs of consecutive documents, which are packed in parallel.
Within each run, dynamic programming selects the sequence boundaries that minimise padding plus the
penalties for splitting documents and sentences.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, octet_length, xxhash64

from shelfmark.distributed.ordering import add_running_total
from shelfmark.llm.arrays import buffers_to_arrow, concat_ranges
from shelfmark.llm.batches import (
    ROW_BYTES,
    Batches,
    map_partitions,
    rebatch,
    iter_sorted_groups,
)
from shelfmark.llm.bpe import ByteLevelBpe
from shelfmark.llm.frames import document_key, select_id_and_text
from shelfmark.workspace import materialize

# Bytes of text packed per batch. Batching leaves only the last sequence of each batch underfilled,
# about one in a thousand at this size.
STRETCH_BYTES = 4 << 20
# Each run's first key is collected to the driver, so cap the count. Larger corpora get longer runs.
MAX_RUNS = 1 << 18

_BETWEEN_SENTENCES = 1
_BETWEEN_DOCUMENTS = 2
_WITHIN_SENTENCE = 3
_PIECES = """doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,
             offset long"""


@dataclass(frozen=True)
class Layout:
    """Sequence format and split penalties, with penalties measured in padding tokens.

    Splitting at a document boundary is free. A mid-sentence split can be unavoidable, e.g. when a
    sentence exceeds the window, so long sentences get a candidate split every ``stride`` tokens.
    """

    window: int = 1024
    end_id: int = 0
    document_penalty: int = 8
    sentence_penalty: int = 64
    stride: int = 64


@dataclass(frozen=True)
class _PackedBatch:
    """A packed batch of consecutive documents. Offsets are in tokens from the batch start."""

    doc_ids: pa.Array
    ids: np.ndarray
    document_offsets: np.ndarray
    sequence_offsets: np.ndarray
    first_sequence: int


def pack_documents(
    docs: DataFrame, tokenizer: ByteLevelBpe, config: Layout = Layout()
) -> DataFrame:
    """Pack documents and return one row per segment (the part of a document in one sequence).

    Each document is encoded as its token ids followed by ``config.end_id``. A segment has
    ``doc_id``, its ``start`` and ``length`` in the document, its ``ids`` as little-endian 32-bit
    integers, ``doc_tokens``, ``sequence_id`` and its ``offset`` in that sequence. Sequence ids
    increase with document ids, have gaps between runs, and are independent of input partitioning.

    Null or empty text encodes to just the end id, and long text spans multiple sequences. Null ids
    sort first. Rows with the same id are ordered by text hash, and duplicate rows are not removed.
    Empty input produces an empty result.
    """
    return _pack(docs, tokenizer, config, _render_segments, _PIECES)


def build_training_sequences(
    docs: DataFrame, tokenizer: ByteLevelBpe, config: Layout = Layout(), pad_id: int = 0
) -> DataFrame:
    """Return packed sequences as rows of ``sequence_id``, ``n_tokens`` and padded ``input_ids``.

    Uses the same packing as :func:`pack_documents`.
    """

    def render_padded_sequences(stretch: _PackedBatch) -> dict:
        lengths = np.diff(stretch.sequence_offsets)
        input_ids = np.full((len(lengths), config.window), pad_id, np.int32)
        input_ids[np.arange(config.window) < lengths[:, None]] = stretch.ids
        sequence_ids = stretch.first_sequence + np.arange(len(lengths))
        return {
            "sequence_id": sequence_ids,
            "n_tokens": lengths,
            "input_ids": list(input_ids),
        }

    schema = "sequence_id long, n_tokens long, input_ids array<int>"
    return _pack(docs, tokenizer, config, render_padded_sequences, schema)


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the split positions that minimise padding plus penalties, including both endpoints.

    With cost(j) = penalty(j) + min of cost(i) + window - (position(j) - position(i)), the optimal i
    minimises cost(i) + position(i) within the window. A monotonic queue tracks this sliding-window
    minimum, so the algorithm runs in linear time. Ties are broken in favour of the later split.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for j in range(1, len(positions)):
        position = positions[j]
        while position - queue[0][1] > window:
            queue.popleft()
        min_cost, _, predecessors[j] = queue[0]
        total_cost = min_cost + window + penalties[j]
        while queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position, j))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[j] for j in reversed(path)]


def _pack(
    docs: DataFrame,
    tokenizer: ByteLevelBpe,
    config: Layout,
    render: Callable[[_PackedBatch], dict],
    schema: str,
) -> DataFrame:
    def pack_partition(batches: Batches) -> Iterator[dict]:
        for run_id, run_batches in iter_sorted_groups(batches, "run"):
            next_sequence_id = run_id << 32
            for batch in rebatch(run_batches, batch_bytes):
                packed_batch = _pack_batch(batch, tokenizer, config, next_sequence_id)
                next_sequence_id += len(packed_batch.sequence_offsets) - 1
                yield render(packed_batch)

    texts = select_id_and_text(docs)
    batch_bytes = STRETCH_BYTES
    range_bounds = _compute_range_bounds(texts)
    sorted_df = (
        texts.withColumn("run", _range_id(range_bounds))
        .repartitionById(len(range_bounds) + 1, col("run").cast("int"))
        .sortWithinPartitions("run", "doc_id", xxhash64("text"))
    )
    return map_partitions(sorted_df, pack_partition, schema)


def _compute_range_bounds(texts: DataFrame) -> np.ndarray:
    """Return the starting key of every run except the first. Runs are balanced by byte size."""
    size = F.sum(octet_length("text") + ROW_BYTES).alias("size")
    sizes_df = materialize(texts.groupBy(document_key().alias("key")).agg(size))
    run_bytes = max(
        STRETCH_BYTES, (sizes_df.groupBy().sum("size").first()[0] or 0) // MAX_RUNS + 1
    )
    bounds_df = (
        add_running_total(
            sizes_df, [], ["key.doc_id", "key.text_hash"], col("size"), "through", True
        )
        .groupBy(expr(f"(through - size) div {run_bytes} AS run"))
        .agg(F.min("key").alias("key"))
        .filter("run > 0")
    )
    return np.sort(_to_sortable_keys(bounds_df.toArrow()["key"].combine_chunks()))


def _range_id(range_bounds: np.ndarray) -> Column:
    def lookup_range_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(range_bounds, _to_sortable_keys(keys), side="right")
        )

    return arrow_udf(lookup_range_ids, "long")(document_key())


def _to_sortable_keys(keys: pa.StructArray) -> np.ndarray:
    """Convert document keys to NumPy records that match Spark's sort order (null ids first)."""
    ids, hashes = keys.flatten()
    fields = ids.is_valid(), ids.fill_null(0), hashes
    return np.rec.fromarrays([field.to_numpy(zero_copy_only=False) for field in fields])


def _pack_batch(
    docs: pa.RecordBatch,
    tokenizer: ByteLevelBpe,
    config: Layout,
    first_sequence_id: int,
) -> _PackedBatch:
    ids, offsets = tokenizer.encode(docs["text"], config.end_id)
    positions, penalties = _candidate_splits(
        tokenizer.ends_sentence[ids], offsets, config
    )
    splits = find_optimal_splits(positions.tolist(), penalties.tolist(), config.window)
    return _PackedBatch(
        docs["doc_id"], ids, offsets, np.array(splits), first_sequence_id
    )


def _candidate_splits(
    ends_sentence: np.ndarray, document_offsets: np.ndarray, config: Layout
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate splits and their penalties. Closing punctuation stays with its sentence."""
    ends_sentence[document_offsets[1:] - 1] = True
    split_types = np.zeros(len(ends_sentence) + 1, np.int8)
    split_types[1:-1] = ends_sentence[:-1] > ends_sentence[1:]
    split_types[document_offsets] = _BETWEEN_DOCUMENTS
    bounds = np.flatnonzero(split_types)
    stride = min(config.stride, config.window)
    counts = (np.diff(bounds) - 1) // stride
    stride_splits = np.repeat(bounds[:-1], counts) + stride * concat_ranges(
        np.ones_like(counts), counts
    )
    split_types[stride_splits] = _WITHIN_SENTENCE
    penalties = np.zeros(_WITHIN_SENTENCE + 1, np.int64)
    penalties[_BETWEEN_SENTENCES] = config.document_penalty
    penalties[_WITHIN_SENTENCE] = config.document_penalty + config.sentence_penalty
    positions = np.flatnonzero(split_types)
    return positions, penalties[split_types[positions]]


def _render_segments(stretch: _PackedBatch) -> dict:
    bounds = np.union1d(stretch.document_offsets, stretch.sequence_offsets)
    starts = bounds[:-1]
    doc_indices = np.searchsorted(stretch.document_offsets, starts, side="right") - 1
    sequence_indices = (
        np.searchsorted(stretch.sequence_offsets, starts, side="right") - 1
    )
    return {
        "doc_id": stretch.doc_ids.take(doc_indices),
        "start": starts - stretch.document_offsets[doc_indices],
        "length": np.diff(bounds),
        "ids": buffers_to_arrow(
            stretch.ids.astype("<u4", copy=False).view(np.uint8), 4 * bounds
        ),
        "doc_tokens": np.diff(stretch.document_offsets)[doc_indices],
        "sequence_id": stretch.first_sequence + sequence_indices,
        "offset": starts - stretch.sequence_offsets[sequence_indices],
    }
