"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def unique_with_inverse(
    sequences: list[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct values of all sequences, and each sequence's inverse indices."""
    distinct, inverse = np.unique(np.concatenate(sequences), return_inverse=True)
    return distinct, np.split(
        inverse, lengths_to_offsets(list(map(len, sequences)))[1:-1]
    )


def iter_timestep_indices(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices of every sequence's first element, then every second element, and so on.

    Sequences are sorted longest first, so the active ones are always a prefix of the previous step.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    for step, count in enumerate(active_counts):
        yield starts[:count] + step


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must have no nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_arrow(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, split into byte planes so that small values compress well."""
    values, planes = values.astype("<u8"), np.zeros((8, len(values)), np.uint8)
    for byte_index in range(-(-int(values.max(initial=0)).bit_length() // 8)):
        planes[byte_index] = values.view(np.uint8)[byte_index::8]
    return zstandard.compress(planes.ravel(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into unsigned integers."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index in np.flatnonzero(planes.max(axis=1, initial=0)):
        values[:, byte_index] = planes[byte_index]
    return values.view("<u8").ravel()
