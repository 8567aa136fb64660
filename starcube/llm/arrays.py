"""Vectorised NumPy helpers for batches of concatenated texts, for use on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this size to bound task memory.
CHUNK_BYTES = 1 << 19

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `size` bytes of `column`. Rows are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts, ends = find_runs(lengths_to_offsets(lengths)[:-1] // size)
        for start, end in zip(starts, ends, strict=True):
            yield batch.slice(start, end - start)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n texts and their n + 1 offsets, treating nulls as empty."""
    binary_array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def propagate_nulls(source: pa.Array, values: pa.Array) -> pa.Array:
    """Return `values` with nulls wherever `source` is null."""
    return pc.if_else(source.is_null(), pa.scalar(None, values.type), values)


def flatten_struct_lists(lists: pa.Array, *fields: str) -> list[np.ndarray]:
    """Flatten a list-of-struct column into parent row indices, followed by one array per field."""
    structs = lists.flatten()
    row_indices = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    )
    return [
        row_indices,
        *(structs.field(name).to_numpy().astype(np.int64) for name in fields),
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(starts[i], starts[i] + lengths[i])` for every i."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def count_unique_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts, ends = find_runs(sorted_values)
    return sorted_values[starts], ends - starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """View the 8-byte window at each position as a big-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each `values[start:end]`."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE_INVERSE, np.uint64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        + (ends - starts).astype(np.uint64)
    )


def find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in the window of `width` starting at each position.

    Only the upper 32 bits are compared and the leftmost hash wins ties, so identical windows
    select the same minimizer.
    """
    window_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        window_min[:-step] = np.minimum(window_min[:-step], window_min[step:])
        current_width += step
    return (window_min & 0xFFFFFFFF).view(np.int64)
