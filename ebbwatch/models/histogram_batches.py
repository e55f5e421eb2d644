"""Executor-side Newton boosting: build gradient histograms and find splits.

The root is node 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
"""

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Indices of the histogram statistics: negative gradient sum, Hessian sum and row count.
PULL, CURVATURE, ROWS = range(3)

# Path from the root to a node: (feature, last left bin, goes left) for each split.
Path = tuple[tuple[int, int, bool], ...]
# Arrays for a block of rows: bins (rows x features), label, weight, key, part (partition), margin.
Block = dict[str, np.ndarray]
# A node to evaluate: (node id, path, task that finds its split).
Request = tuple[int, Path, int]
# A shuffle record: (target task, (node id, source partition, payload)).
Message = tuple[int, tuple[int, int, object]]
# (gain, feature, last left bin, left child sums, right child sums).
Split = tuple[float, int, int, list[float], list[float]]

# Keeps the Newton step finite when a leaf's predictions are close to 0 or 1.
_MIN_HESSIAN = 1e-9
# Gains below this are floating-point noise.
_MIN_GAIN = 1e-9
# Number of values to accumulate at a time, sized to fit in the CPU cache.
_CELLS_PER_STEP = 32_768
_HISTOGRAM_CACHE_BYTES = 64_000_000


class SplitSearchParams(NamedTuple):
    """Parameters and constraints for growing one tree.

    ``bag`` holds an odd multiplier used to sample rows by key, and the sampling fraction.
    Splits with a gain below ``least_gain`` are pruned, as the leaf limit would be reached first.
    """

    offered: np.ndarray
    canaries: Sequence[int]
    bag: tuple[int, float]
    bins: int
    leaves: int
    leaf_rows: int
    lambda_l1: float
    lambda_l2: float
    least_gain: float = 0.0


def compute_newton_step(sums: Sequence, search: SplitSearchParams) -> np.ndarray:
    """Return the log-odds update that minimises the regularised loss."""
    return _soft_threshold(sums, search) / np.maximum(
        sums[CURVATURE] + search.lambda_l2, _MIN_HESSIAN
    )


def should_split(split: Split, search: SplitSearchParams) -> bool:
    """Return whether a split has enough gain and does not use a canary (noise) feature."""
    gain, feature, *_ = split
    return (
        gain > _MIN_GAIN
        and gain >= search.least_gain
        and feature not in search.canaries
    )


def advanced(block: Block, tree: Sequence[np.ndarray]) -> Block:
    """Return the block with each row's leaf value added to its margin.

    ``tree`` holds per-node arrays of values, split features, last left bins and left child indices
    (0 for leaves). A right child is stored directly after its left sibling.
    """
    value, feature, split_bin, left_child = tree
    node = np.zeros(len(block["margin"]), np.intp)
    active = np.arange(len(node))
    while (active := active[left_child[node[active]] > 0]).size:
        current = node[active]
        node[active] = left_child[current] + (
            block["bins"][active, feature[current]] > split_bin[current]
        )
    return block | {"margin": block["margin"] + value[node]}


def histograms(
    part: int,
    blocks: Iterable[Block],
    nodes: Sequence[Request],
    search: SplitSearchParams,
) -> Iterator[Message]:
    """Yield a partition's ``PULL``, ``CURVATURE`` and ``ROWS`` by feature and bin for each node."""
    totals = [_empty_histogram(search) for _ in nodes]
    for block in blocks:
        for histogram, (bins, grad_hess) in zip(
            totals, _iter_node_rows(block, nodes, search), strict=True
        ):
            _accumulate_histogram(histogram, bins, grad_hess, np.arange(len(grad_hess)))
    for (node_id, _, task), (sums, counts) in zip(nodes, totals, strict=True):
        yield task, (node_id, part, np.stack([sums.real, sums.imag, counts]))


def splits(
    messages: Iterable[Message], search: SplitSearchParams
) -> Iterator[tuple[int, Split]]:
    """Merge each node's partial ``histograms`` and yield its best split."""
    for node_id, (_, partial_histograms) in _group_by_node(messages):
        yield node_id, _find_best_split(sum(partial_histograms), search.offered, search)


def branch_rows(
    _: int, blocks: Iterable[Block], nodes: Sequence[Request], search: SplitSearchParams
) -> Iterator[Message]:
    """Yield the candidate feature bins and gradients of a partition's rows for each node."""
    for block in blocks:
        for (node_id, _, task), rows in zip(
            nodes, _iter_node_rows(block, nodes, search), strict=True
        ):
            yield task, (node_id, int(block["part"][0]), rows)


def branches(
    messages: Iterable[Message], search: SplitSearchParams
) -> Iterator[tuple[int, Split]]:
    """Yield each node's best split and its subtree's splits, computed from ``branch_rows``."""
    for node_id, (partition_ids, payloads) in _group_by_node(messages):
        bins, grad_hess = map(np.concatenate, zip(*payloads, strict=True))
        partition_ids = np.repeat(
            partition_ids, [len(block_bins) for block_bins, _ in payloads]
        )
        yield from _grow_subtree(
            node_id, bins, grad_hess, partition_ids, search
        ).items()


def _iter_node_rows(
    block: Block, nodes: Sequence[Request], search: SplitSearchParams
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each node's candidate bins, and ``-gradient + 1j * hessian`` to sum both at once."""
    prob = (1 + np.tanh(block["margin"] / 2)) / 2
    weight = block["weight"]
    grad_hess = weight * (block["label"] - prob) + 1j * (weight * prob * (1 - prob))
    draws = block["key"].view(np.uint64) * np.uint64(search.bag[0]) / 2.0**64
    bins = block["bins"]
    rows_by_node = {1: np.flatnonzero(draws <= search.bag[1])}
    for node_id, path, _ in nodes:
        for depth, (feature, split_bin, goes_left) in enumerate(path, 1):
            if (path_node_id := node_id >> (len(path) - depth)) not in rows_by_node:
                rows = rows_by_node[path_node_id // 2]
                rows_by_node[path_node_id] = rows[
                    (bins[rows, feature] <= split_bin) == goes_left
                ]
        rows = rows_by_node[node_id]
        yield bins.take(rows, axis=0).take(search.offered, axis=1), grad_hess[rows]


def _group_by_node(
    messages: Iterable[Message],
) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Yield each node's partition ids and payloads, sorted to be independent of shuffle order."""
    by_node = defaultdict(list)
    for _, (node_id, part, payload) in messages:
        by_node[node_id].append((part, payload))
    for node_id in sorted(by_node):
        yield node_id, zip(
            *sorted(by_node.pop(node_id), key=lambda pair: pair[0]), strict=True
        )


def _empty_histogram(search: SplitSearchParams) -> tuple[np.ndarray, np.ndarray]:
    shape = len(search.offered), search.bins
    return np.zeros(shape, np.complex128), np.zeros(shape, np.int64)


def _accumulate_histogram(
    histogram: tuple[np.ndarray, np.ndarray],
    bins: np.ndarray,
    grad_hess: np.ndarray,
    rows: np.ndarray,
) -> None:
    num_features, num_bins = histogram[0].shape
    offsets = np.arange(num_features) * num_bins
    chunk_size = max(_CELLS_PER_STEP // num_features, 1)
    for start in range(0, len(rows), chunk_size):
        chunk = rows[start : start + chunk_size]
        cells = (bins.take(chunk, axis=0) + offsets).ravel()
        np.add.at(histogram[0].ravel(), cells, grad_hess[chunk].repeat(num_features))
        np.add.at(histogram[1].ravel(), cells, 1)


def _soft_threshold(sums: Sequence, search: SplitSearchParams) -> np.ndarray:
    neg_gradient = sums[PULL]
    penalty = search.lambda_l1
    return (
        neg_gradient - np.clip(neg_gradient, -penalty, penalty)
        if penalty
        else neg_gradient
    )


def _compute_split_gains(left: np.ndarray, search: SplitSearchParams) -> np.ndarray:
    """Compute each split's gain from the cumulative left sums, whose last entry covers all rows."""

    def compute_leaf_gain(sums: np.ndarray) -> np.ndarray:
        return compute_newton_step(sums, search) * _soft_threshold(sums, search)

    right = left[:, -1:] - left
    gains = (
        compute_leaf_gain(left)
        + compute_leaf_gain(right)
        - compute_leaf_gain(left[:, -1])
    )
    gains *= np.minimum(left[ROWS], right[ROWS]) >= search.leaf_rows
    return gains


def _find_best_split(
    histogram: np.ndarray, features: np.ndarray, search: SplitSearchParams
) -> Split:
    left = histogram.cumsum(axis=2).reshape(3, -1)
    gains = _compute_split_gains(left, search)
    best = int(gains.argmax())
    child_sums = left[:, best].tolist(), (left[:, -1] - left[:, best]).tolist()
    return (
        float(gains[best]),
        int(features[best // search.bins]),
        best % search.bins,
        *child_sums,
    )


def _grow_subtree(
    root_id: int,
    bins: np.ndarray,
    grad_hess: np.ndarray,
    partition_ids: np.ndarray,
    search: SplitSearchParams,
) -> dict[int, Split]:
    """Grow a subtree from ``root_id`` up to the leaf limit and return its splits by node id.

    Only the smaller child is aggregated; its sibling uses histogram subtraction. This introduces
    rounding error, so the best features are re-aggregated by partition, as they are for large nodes.
    """
    splits_by_node = {}
    heap = []
    tie_breaker = count()
    may_hit_leaf_limit = len(grad_hess) > search.leaves * search.leaf_rows

    def compute_left_sums(rows: np.ndarray) -> np.ndarray:
        _accumulate_histogram(
            histogram := _empty_histogram(search), bins, grad_hess, rows
        )
        sums, counts = (total.cumsum(axis=1).ravel() for total in histogram)
        return np.stack([sums.real, sums.imag, counts])

    def find_best_split_among(feature_indices: np.ndarray, rows: np.ndarray) -> Split:
        shape = (
            partition_ids[rows].max(initial=0) + 1,
            len(feature_indices),
            search.bins,
        )
        histogram_rows = (
            partition_ids[rows] * len(feature_indices)
            + np.arange(len(feature_indices))[:, None]
        )
        cells = (
            histogram_rows * search.bins + bins[rows, feature_indices[:, None]]
        ).ravel()
        tiled = np.tile(grad_hess[rows], len(feature_indices))
        sums = [
            np.bincount(cells, weights, np.prod(shape))
            for weights in (tiled.real, tiled.imag, None)
        ]
        histogram = np.array(sums, float).reshape(3, *shape).sum(axis=1)
        return _find_best_split(histogram, search.offered[feature_indices], search)

    def evaluate_node(node_id: int, rows: np.ndarray, left: np.ndarray) -> None:
        gains = _compute_split_gains(left, search)
        cutoff = max(gains.max() * (1 - 1e-9) - 1e-11, _MIN_GAIN / 2)
        feature_indices = np.unique(
            np.append(np.flatnonzero(gains >= cutoff), len(gains) - 1) // search.bins
        )
        split = find_best_split_among(feature_indices, rows)
        if should_split(split, search):
            cached_sums = (
                left if len(heap) * left.nbytes < _HISTOGRAM_CACHE_BYTES else None
            )
            # If every split will be applied, expanding small nodes first keeps the heap small.
            priority = -split[0] if may_hit_leaf_limit else len(rows)
            heapq.heappush(
                heap, (priority, next(tie_breaker), node_id, rows, cached_sums)
            )
        if should_split(split, search) or node_id == root_id:
            splits_by_node[node_id] = split

    evaluate_node(
        root_id, all_rows := np.arange(len(grad_hess)), compute_left_sums(all_rows)
    )
    for _ in range(search.leaves - 2):
        if not heap:
            break
        *_, node_id, rows, parent_sums = heapq.heappop(heap)
        _, feature, split_bin, *_ = splits_by_node[node_id]
        goes_left = bins[rows, (search.offered == feature).argmax()] <= split_bin
        child_rows = {2 * node_id: rows[goes_left], 2 * node_id + 1: rows[~goes_left]}
        smaller, larger = sorted(child_rows, key=lambda child: len(child_rows[child]))
        if splittable := [
            child
            for child in child_rows
            if len(child_rows[child]) >= 2 * search.leaf_rows
        ]:
            sums = {smaller: compute_left_sums(child_rows[smaller])}
            sums[larger] = (
                compute_left_sums(child_rows[larger])
                if parent_sums is None
                else parent_sums - sums[smaller]
            )
            for child in splittable:
                evaluate_node(child, child_rows[child], sums[child])
    return splits_by_node
