"""NumPy helpers for ragged arrays and their compact encoding in Arrow columns."""

import numpy as np
import pyarrow as pa

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_constant(seed: int) -> np.uint64:
    """Return a pseudorandom odd constant that selects one of many independent hash functions."""
    return mix64(np.array([seed + 1], np.uint64) * GOLDEN_RATIO_64)[0] | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment of ``values``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_integers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as LEB128 varints, with one binary value per segment."""
    lengths = np.ones(len(values), np.int8)
    max_bytes = max((int(values.max(initial=0)).bit_length() + 6) // 7, 1)
    for byte_index in range(1, max_bytes):
        lengths += values >= 1 << 7 * byte_index
    encoded = np.empty((len(values), max_bytes), np.uint8)
    is_used = np.empty((len(values), max_bytes), bool)
    for byte_index in range(max_bytes):
        low_bits = (values >> 7 * byte_index).astype(np.uint8) & 0x7F
        encoded[:, byte_index] = (
            low_bits | (lengths > byte_index + 1).view(np.uint8) * 0x80
        )
        is_used[:, byte_index] = lengths > byte_index
    return to_binary_column(
        encoded.ravel().compress(is_used.ravel()), lengths_to_offsets(lengths)[offsets]
    )


def unpack_integers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_integers`` into values and offsets."""
    data, byte_offsets = column_bytes(column)
    last_byte_indices = np.flatnonzero(data < 0x80)
    values = data[last_byte_indices].astype(np.int64)
    lengths = np.diff(last_byte_indices, prepend=-1)
    for lookback in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > lookback)
        values[pending] = (
            values[pending] << 7 | data[last_byte_indices[pending] - lookback] & 0x7F
        )
    return values, np.searchsorted(last_byte_indices, byte_offsets)


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode non-empty, ascending segments and pack them with ``pack_integers``."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack_integers(deltas, offsets)


def delta_decode(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``delta_encode`` into values and offsets."""
    deltas, offsets = unpack_integers(column)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(is_run_start(sorted_values)), len(sorted_values))
