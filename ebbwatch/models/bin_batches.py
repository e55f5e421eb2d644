"""Executor-side feature binning: count values, compute bin edges and assign bins."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTS_SCHEMA = "feature int, values array<double>, counts array<int>"
EDGES_SCHEMA = "feature int, edges array<double>"

_CELLS_PER_BLOCK = 2_000_000


def value_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct values and their counts, with one row per feature."""
    for _, matrix in _iter_feature_blocks(batches):
        matrix.sort()
        is_run_start = np.ones(matrix.shape, bool)
        is_run_start[:, 1:] = matrix[:, 1:] != matrix[:, :-1]
        offsets = np.append(0, is_run_start.sum(axis=1).cumsum())
        counts = np.diff(np.flatnonzero(is_run_start), append=matrix.size).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "feature": np.arange(len(matrix), dtype=np.int32),
                "values": pa.ListArray.from_arrays(offsets, matrix[is_run_start]),
                "counts": pa.ListArray.from_arrays(offsets, counts),
            }
        )


def make_bin_edges_function(bins: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that computes one feature's bin edges from its ``value_counts``."""

    def compute_edges(partial_counts: pa.Table) -> pa.Table:
        values, counts = (
            partial_counts[name].combine_chunks().flatten().to_numpy()
            for name in ("values", "counts")
        )
        values, inverse = np.unique(values, return_inverse=True)
        counts = np.bincount(inverse, counts)
        is_frequent = counts * bins >= 2 * counts.sum()
        cum_counts = np.append(0, np.where(is_frequent, 0, counts).cumsum())
        remaining_bins = bins - 2 * is_frequent.sum()
        bin_ids = np.minimum(
            np.floor(cum_counts * remaining_bins / max(cum_counts[-1], 1)),
            remaining_bins - 1,
        )
        is_edge = (
            (len(values) <= bins)
            | is_frequent[:-1]
            | is_frequent[1:]
            | (np.diff(bin_ids)[:-1] > 0)
        )
        edges = np.sort((values[:-1] / 2 + values[1:] / 2)[is_edge])
        edges = pa.ListArray.from_arrays([0, len(edges)], edges)
        return pa.table({"feature": partial_counts["feature"][:1], "edges": edges})

    return compute_edges


def binned_blocks(
    batches: Iterable[pa.RecordBatch], edges: Sequence[np.ndarray], margin: float
) -> Iterator[pa.RecordBatch]:
    """Yield pickled blocks with each value replaced by its bin: the number of edges below it."""
    bin_dtype = np.min_scalar_type(max(map(len, edges)))
    for rows, matrix in _iter_feature_blocks(batches):
        block = {
            name: rows[name].to_numpy() for name in ("label", "weight", "key", "part")
        }
        block["bins"] = np.array(
            list(map(np.searchsorted, edges, matrix)), bin_dtype
        ).T.copy()
        block["margin"] = np.full(len(rows), margin)
        yield pa.record_batch({"block": [cloudpickle.dumps(block)]})


def _iter_feature_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices, each with a copy of its ``values`` shaped (features, rows)."""
    for batch in filter(len, batches):
        block_size = max(_CELLS_PER_BLOCK // len(batch["values"][0]), 1)
        for start in range(0, len(batch), block_size):
            rows = batch.slice(start, block_size)
            yield rows, rows["values"].flatten().to_numpy().reshape(
                len(rows), -1
            ).T.copy()
