"""Executor-side computation of wide history features, using NumPy on sorted Arrow batches.

Arrays have shape ``(num_columns, num_rows)``, with NaN representing null.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_BATCH = 8_000_000
# Sized so that a chunk's values and their lags fit in the CPU cache.
_CELLS_PER_CHUNK = 8192


def append_history(
    batches: Iterable[pa.RecordBatch],
    features: Sequence[tuple[str, str, int]],
    names: Sequence[str],
    kept: Sequence[str],
    entity: str,
    axis: str,
    wanted: str,
) -> Iterator[pa.RecordBatch]:
    """Append ``(column, kind, lookback)`` features to rows sorted by entity and time.

    The output contains the rows flagged by the ``wanted`` column, with the ``kept`` columns
    followed by the features, named by ``names``. Only the lookback rows are carried over between
    batches, so memory usage does not grow with the input.
    """
    specs_by_column = defaultdict(list)
    columns_by_specs = defaultdict(list)
    for column, kind, lookback in features:
        specs_by_column[column].append((kind, lookback))
    for column, specs in specs_by_column.items():
        columns_by_specs[tuple(specs)].append(column)
    max_lookback = max(lookback for *_, lookback in features)
    chunk_size = max(_CELLS_PER_BATCH // len(features), 1)
    for rows, output_indices in _iter_chunks_with_lookback(
        batches, wanted, chunk_size, max_lookback
    ):
        lag_index = _LagIndex(rows, entity, output_indices)
        arrays = {}
        block_size = max(_CELLS_PER_CHUNK // len(output_indices), 1)
        for specs, group in columns_by_specs.items():
            for columns in (
                group[i : i + block_size] for i in range(0, len(group), block_size)
            ):
                block = _ColumnBlock(lag_index, columns)
                for kind, lookback in specs:
                    results = _to_nullable_arrays(block.feature(kind, lookback, axis))
                    arrays.update(
                        ((name, kind, lookback), arr)
                        for name, arr in zip(columns, results)
                    )
        passthrough = rows.select(kept).take(output_indices).columns
        yield pa.record_batch(
            [*passthrough, *map(arrays.get, features)], names=[*kept, *names]
        )


def _iter_chunks_with_lookback(
    batches: Iterable[pa.RecordBatch], wanted: str, step: int, reach: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield contiguous chunks, lookback included, and the indices of up to ``step`` output rows."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        indices = np.flatnonzero(batch[wanted]) + (rows.num_rows - batch.num_rows)
        if indices.size:
            for output_indices in np.array_split(
                indices, math.ceil(indices.size / step)
            ):
                start = max(output_indices[0] - reach, 0)
                yield rows.slice(
                    start, output_indices[-1] + 1 - start
                ), output_indices - start
        carryover = [rows.slice(max(rows.num_rows - reach, 0))]


def _to_nullable_arrays(values: np.ndarray) -> Iterator[pa.Array]:
    for data, validity in zip(
        values, np.packbits(~np.isnan(values), axis=1, bitorder="little")
    ):
        buffers = [pa.py_buffer(validity), pa.py_buffer(data)]
        yield pa.Array.from_buffers(pa.float64(), len(data), buffers)


class _LagIndex:
    """Maps each output row of a contiguous chunk to the preceding rows of the same entity."""

    def __init__(
        self, rows: pa.RecordBatch, entity: str, output_indices: np.ndarray
    ) -> None:
        self.rows = rows
        self._entities = rows[entity].to_numpy()
        self._earlier = {0: output_indices}

    def earlier(self, offset: int) -> np.ndarray:
        """Return the index ``offset`` rows before each output row, or -1 if its entity has none."""
        if offset not in self._earlier:
            indices = np.maximum(self._earlier[0] - offset, -1)
            same_entity = self._entities[indices] == self._entities[self._earlier[0]]
            self._earlier[offset] = np.where(same_entity, indices, -1)
        return self._earlier[offset]


class _ColumnBlock:
    """A block of columns whose lagged values are cached for reuse across features."""

    def __init__(self, timeline: _LagIndex, columns: Sequence[str]) -> None:
        self._timeline = timeline
        # The extra entry is a NaN sentinel, so index -1 reads as null.
        self._values = np.full((len(columns), timeline.rows.num_rows + 1), np.nan)
        for column_values, name in zip(self._values, columns, strict=True):
            column_values[:-1] = timeline.rows[name].to_numpy(zero_copy_only=False)
        self._shifted: dict[int, np.ndarray] = {}
        self._frames: dict[int, np.ndarray] = {}

    def feature(self, kind: str, reach: int, axis: str) -> np.ndarray:
        if kind == "lag":
            return self._lag(reach)
        if kind == "delta":
            return self._lag(0) - self._lag(reach)
        frame = self._frame(reach)
        if kind == "max":
            return np.fmax.reduce(frame)
        if kind == "min":
            return np.fmin.reduce(frame)
        with np.errstate(invalid="ignore"):
            if kind == "mean":
                return np.nansum(frame, axis=0) / np.sum(~np.isnan(frame), axis=0)
            return _slope(frame, _ColumnBlock(self._timeline, [axis])._frame(reach))

    def _frame(self, reach: int) -> np.ndarray:
        if reach not in self._frames:
            self._frames[reach] = np.stack(
                [self._lag(offset) for offset in range(reach, -1, -1)]
            )
        return self._frames[reach]

    def _lag(self, offset: int) -> np.ndarray:
        if offset not in self._shifted:
            self._shifted[offset] = self._values.take(
                self._timeline.earlier(offset), axis=1
            )
        return self._shifted[offset]


def _slope(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the least-squares slope along axis 0; NaN without two distinct integer ``x``."""
    valid_mask = ~(np.isnan(y) | np.isnan(x))
    count = valid_mask.sum(axis=0)
    x = np.where(valid_mask, x, 0.0)
    # Deviations scaled by the count are integers, so constant x gives exactly 0, as does
    # constant y below.
    scaled_dx = (count * x - x.sum(axis=0)) * valid_mask
    dy = np.where(valid_mask, y - np.fmax.reduce(y), 0.0)
    return (
        count * np.sum(scaled_dx * dy, axis=0) / np.sum(scaled_dx * scaled_dx, axis=0)
    )
