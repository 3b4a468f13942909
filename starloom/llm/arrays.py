"""Task-local helpers for ragged arrays: variable-length lists stored as a flat values array plus offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

# The increment and multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

RaggedArray = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Sums of uint64 hashes wrap around on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, dtype=prefix_sums.dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def runs(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split an array into runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split a sequence into balanced slices that each weigh at most ``max_weight``, excluding their last item."""
    offsets = lengths_to_offsets(weights)
    slice_count = offsets[-1] // max_weight + 1
    return (
        slice(start, end)
        for start, end in pairwise(
            runs(offsets[:-1] // (offsets[-1] // slice_count + 1))
        )
    )


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most about ``SLICE_BYTES`` of a string or binary column, to bound task memory."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]
        pa.default_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each list of unsigned integers."""
    positions = spans(1, np.diff(offsets)).view(np.uint64)
    return mix64(list_sums(mix64(positions * GOLDEN + values), offsets))


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as one contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric or boolean Arrow column to NumPy. The column must not contain nulls."""
    return whole(column).to_numpy(zero_copy_only=False)


def to_lists(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Return the flattened values and offsets of an Arrow list column."""
    return numbers(pc.list_flatten(column)), lengths_to_offsets(
        numbers(pc.list_value_length(column))
    )


def to_binary(values: np.ndarray, offsets: np.ndarray | list[int]) -> pa.BinaryArray:
    """Serialize each list as raw bytes, which Spark can transfer without per-element processing."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> RaggedArray:
    """Read a string or binary column as ``dtype`` values and offsets. The column must not contain nulls."""
    column = whole(column).cast(pa.binary())
    offsets = lengths_to_offsets(numbers(pc.binary_length(column)))
    if not offsets[-1]:
        return np.zeros(0, dtype), offsets
    _, offsets_buffer, data_buffer = column.buffers()
    start_byte = np.frombuffer(offsets_buffer, np.int32)[column.offset]
    return (
        np.frombuffer(data_buffer.slice(start_byte, offsets[-1]), dtype),
        offsets // np.dtype(dtype).itemsize,
    )


def to_varints(values: np.ndarray, offsets: np.ndarray | list[int]) -> pa.BinaryArray:
    """Encode lists of non-negative integers as varints (7 bits per byte), so small values use fewer bytes."""
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    encoded = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[positions] = (
            values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        if not has_more.all():
            values = values[has_more]
            positions = positions[has_more]
        values, positions = values >> 7, positions + 1
    return to_binary(encoded, byte_offsets[offsets])


def from_varints(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Decode the output of ``to_varints`` into values and offsets."""
    encoded, offsets = from_binary(column, np.uint8)
    end_positions = np.flatnonzero(encoded < 128)
    values = encoded[end_positions].astype(np.int64)
    widths = np.diff(end_positions, prepend=-1)
    for offset_from_end in range(1, widths.max(initial=0)):
        pending = (
            slice(None)
            if widths.min() > offset_from_end
            else np.flatnonzero(widths > offset_from_end)
        )
        values[pending] = (
            values[pending] << 7
            | encoded[end_positions[pending] - offset_from_end] & 127
        )
    return values, np.searchsorted(end_positions, offsets)
