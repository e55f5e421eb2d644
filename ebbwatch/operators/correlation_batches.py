"""Per-task aggregation for pairwise correlations: central moments of Arrow batches."""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = (
    "a bigint, b bigint, n bigint, mean_a double, mean_b double,"
    " squares_a double, squares_b double, products double"
)

# Below this ratio of centred to raw sum of squares, cancellation makes the result unreliable.
_CANCELLATION_LIMIT = 1e-4


class _Moments(NamedTuple):
    """Square matrices whose entry (a, b) describes column a on rows where a and b are non-null."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def pair_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a task's batches of doubles to one row of moments per column pair ``a < b``."""
    total = None
    for batch in batches:
        moments = _compute_moments(
            np.array([column.to_numpy(zero_copy_only=False) for column in batch])
        )
        total = moments if total is None else _merge(total, moments)
    if total is not None:
        a, b = np.triu_indices(len(total.n), k=1)
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": total.n[a, b].astype(np.int64),
                "mean_a": total.mean[a, b],
                "mean_b": total.mean[b, a],
                "squares_a": total.squares[a, b],
                "squares_b": total.squares[b, a],
                "products": total.products[a, b],
            }
        )


def _compute_moments(values: np.ndarray) -> _Moments:
    """Compute pairwise moments from an array of shape (columns, rows), with NaN for null."""
    not_null = ~np.isnan(values)
    weights = not_null.astype(np.float64)
    n = weights @ weights.T
    means = (np.nansum(values, axis=1) / np.maximum(n.diagonal(), 1))[:, None]
    centred = np.where(not_null, values - means, 0.0)
    shift = centred @ weights.T / np.maximum(n, 1)
    raw_squares = centred**2 @ weights.T
    moments = _Moments(
        n,
        means + shift,
        raw_squares - n * shift**2,
        centred @ centred.T - n * shift * shift.T,
    )
    # If a column is (nearly) constant on a pair's rows, recompute on just those rows for precision.
    for a, b in np.argwhere(moments.squares < _CANCELLATION_LIMIT * raw_squares):
        x, y = values[[a, b]][:, not_null[a] & not_null[b]]
        moments.mean[a, b] = x[0] + np.mean(x - x[0])
        deviations = x - moments.mean[a, b]
        moments.squares[a, b] = deviations @ deviations
        moments.products[a, b] = moments.products[b, a] = deviations @ (y - y.mean())
    return moments


def _merge(left: _Moments, right: _Moments) -> _Moments:
    """Merge moments with the Chan-Golub-LeVeque update, keeping a constant's ``squares`` at 0."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return _Moments(
        n,
        left.mean + delta * right_weight,
        left.squares + right.squares + left.n * right_weight * delta**2,
        left.products + right.products + left.n * right_weight * delta * delta.T,
    )
