"""Histogram-based Newton boosting with leaf-wise tree growth and L1/L2 regularization.

Features are binned once. For the large nodes of a level, each partition builds gradient histograms
by feature and bin, and a shuffle merges them and selects the splits. For small nodes, the rows
themselves are shuffled by node and each subtree is grown locally within one task. This avoids one
job per level for deep trees, and only splits are collected to the driver. Splits are applied in
best-first order up to the leaf limit. Each row tracks a running margin. Caching it also copies the
row's bins, so wider datasets are cached less often and re-evaluate more recent trees instead.

The ``canary`` learner adds noise columns to the split candidates. If a noise column has the best
split, the real features have no signal left at that node, so it remains a leaf. This removes the
need to tune tree size.
"""

import heapq
import math
import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel

from ebbwatch.models import histogram_batches
from ebbwatch.models.binning import bin_training_set, compute_base_margin
from ebbwatch.models.histogram_batches import (
    ROWS,
    Path,
    SplitSearchParams,
    Split,
    should_split,
    compute_newton_step,
)
from ebbwatch.models.settings import CANARY, TreeSettings
from ebbwatch.models.training_set import TrainingSet
from ebbwatch.models.trees import Node, PackedTree, TreeModel
from ebbwatch.operators.sampling import NOISE_PREFIX

_ROOT = 1
_ROUNDS_PER_CHECKPOINT = 12
_MAX_ROUNDS_PER_COPY = 36
# Traversing one tree for a row costs about as much as copying this many of its bins.
_BINS_PER_WALK = 64
_BYTES_PER_BIN = 24
# Maximum total histogram size per partition in a single job.
_HISTOGRAM_BYTES = 24_000_000
# Size limit, in one-byte cells, for growing a subtree locally. It scales with the leaf count
# because small trees have few per-level jobs to save.
_MAX_BRANCH_CELLS = 64_000_000
_BRANCH_CELLS_PER_LEAF = 1_000_000
# Nodes are assigned to a task until its input reaches this size.
_BYTES_PER_TASK = 8_000_000


def boost(training_set: TrainingSet, settings: TreeSettings) -> Iterator[TreeModel]:
    """Yield the model after each boosting round. Rounds are fitted lazily."""
    canary_mask = [
        settings.learner == CANARY and name.startswith(NOISE_PREFIX)
        for name in training_set.features
    ]
    canary_indices = [index for index, is_canary in enumerate(canary_mask) if is_canary]
    real_indices = [
        index for index, is_canary in enumerate(canary_mask) if not is_canary
    ]
    if settings.learner == CANARY and not canary_indices:
        raise ValueError(f"The canary learner needs features named {NOISE_PREFIX}_*.")
    edges, blocks = bin_training_set(training_set, settings.max_bins)
    num_sampled_features = math.ceil(settings.feature_fraction * len(real_indices))
    max_branch_cells = min(
        _BRANCH_CELLS_PER_LEAF * settings.num_leaves, _MAX_BRANCH_CELLS
    )
    max_branch_rows = max_branch_cells // (num_sampled_features + len(canary_indices))
    num_sampled_rows = math.ceil(settings.bagging_fraction * training_set.size)
    if num_sampled_rows <= max_branch_rows:
        blocks = blocks.coalesce(1)
    limits = settings.max_bins, settings.num_leaves, settings.min_data_in_leaf
    model = TreeModel(training_set.features, compute_base_margin(training_set))
    rng = random.Random(settings.seed)
    cached_rdds = []
    cache_interval = min(
        max(len(training_set.features) // _BINS_PER_WALK, 1), _MAX_ROUNDS_PER_COPY
    )
    checkpoint_interval = cache_interval * max(
        _ROUNDS_PER_CHECKPOINT // cache_interval, 1
    )
    try:
        for round_index in range(settings.rounds):
            if round_index and round_index % cache_interval == 0:
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if round_index and round_index % checkpoint_interval == 0:
                blocks.checkpoint()
            candidate_features = np.array(
                rng.sample(real_indices, num_sampled_features) + canary_indices
            )
            bagging_params = rng.getrandbits(64) | 1, settings.bagging_fraction
            search = SplitSearchParams(
                candidate_features,
                canary_indices,
                bagging_params,
                *limits,
                settings.lambda_l1,
                settings.lambda_l2,
            )
            tree, split_bins = _grow_tree(
                blocks, search, num_sampled_rows, max_branch_rows, edges, settings
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            values, features, _, left_children, *_ = zip(*tree, strict=True)
            tree_arrays = np.array(values), *np.array(
                [features, split_bins, left_children], np.int32
            )
            blocks = blocks.map(partial(histogram_batches.advanced, tree=tree_arrays))
            model = replace(model, trees=(*model.trees, PackedTree(tree)))
            yield model
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _grow_tree(
    blocks: RDD,
    search: SplitSearchParams,
    size: int,
    max_branch_rows: int,
    edges: Sequence[np.ndarray],
    settings: TreeSettings,
) -> tuple[list[Node], list[int]]:
    """Grow one tree best-first and return its nodes and the highest bin each node sends left.

    Each iteration rebuilds the tree from the known splits, then evaluates all pending large leaves
    together. This repeats about once per level. One more job grows the small leaves' subtrees.

    New splits can only push known splits later in the order. So once the known splits reach the
    leaf limit, the children of the last split remain leaves, and any split with a lower gain than
    all of the applied ones can be pruned.
    """
    max_step = settings.gradient_bound if settings.learner == CANARY else math.inf
    known: dict[int, Split] = {}
    completed_nodes: set[int] = set()

    def add_leaf(node_id: int, sums: Sequence[float]) -> int:
        step = settings.learning_rate * float(compute_newton_step(sums, search))
        nodes.append(Node(max(-max_step, min(step, max_step)), rows=int(sums[ROWS])))
        if node_id // 2 in completed_nodes:
            completed_nodes.add(node_id)
        if (split := known.get(node_id)) is None:
            if (
                sums[ROWS] >= 2 * settings.min_data_in_leaf
                and node_id not in completed_nodes
            ):
                pending_nodes[node_id] = sums[ROWS]
        elif should_split(split, search):
            heapq.heappush(split_heap, (-split[0], len(nodes) - 1, node_id))
        return len(nodes) - 1

    pending_nodes, min_gain = {_ROOT: size}, 0.0
    while pending_nodes:
        if large_nodes := [
            node_id for node_id, rows in pending_nodes.items() if rows > max_branch_rows
        ]:
            known |= _split_nodes(blocks, search, known, large_nodes)
        else:
            pruned_search = search._replace(least_gain=min_gain)
            known |= _finish_branches(blocks, pruned_search, known, pending_nodes)
            completed_nodes.update(pending_nodes)
        nodes, split_bins, split_heap, pending_nodes, gains = [], {}, [], {}, {}
        add_leaf(_ROOT, np.add(*known[_ROOT][3:]))
        while split_heap and len(nodes) < 2 * settings.num_leaves - 1:
            _, index, node_id = heapq.heappop(split_heap)
            gains[node_id], feature, split_bins[index], *child_sums = known[node_id]
            left, right = (
                add_leaf(2 * node_id + side, sums)
                for side, sums in enumerate(child_sums)
            )
            threshold = float(edges[feature][split_bins[index]])
            parent = nodes[index]
            nodes[index] = Node(
                parent.value, feature, threshold, left, right, parent.rows
            )
        if len(gains) == settings.num_leaves - 1:
            min_gain = min(gains.values())
            pending_nodes = {
                leaf_id: rows
                for leaf_id, rows in pending_nodes.items()
                if leaf_id // 2 != node_id
            }
    return nodes, [split_bins.get(index, 0) for index in range(len(nodes))]


def _split_nodes(
    blocks: RDD,
    search: SplitSearchParams,
    known: Mapping[int, Split],
    node_ids: Sequence[int],
) -> dict[int, Split]:
    bytes_per_node = len(search.offered) * search.bins * _BYTES_PER_BIN
    nodes_per_job = max(_HISTOGRAM_BYTES // bytes_per_node, 1)
    splits = {}
    map_reduce_fns = histogram_batches.histograms, histogram_batches.splits
    for start in range(0, len(node_ids), nodes_per_job):
        sizes = dict.fromkeys(
            node_ids[start : start + nodes_per_job],
            bytes_per_node * blocks.getNumPartitions(),
        )
        splits |= _examine(blocks, search, known, sizes, *map_reduce_fns)
    return splits


def _finish_branches(
    blocks: RDD,
    search: SplitSearchParams,
    known: Mapping[int, Split],
    rows: Mapping[int, float],
) -> dict[int, Split]:
    sizes = {
        node_id: row_count * len(search.offered) for node_id, row_count in rows.items()
    }
    map_reduce_fns = histogram_batches.branch_rows, histogram_batches.branches
    return _examine(blocks, search, known, sizes, *map_reduce_fns)


def _examine(
    blocks: RDD,
    search: SplitSearchParams,
    known: Mapping[int, Split],
    sizes: Mapping[int, float],
    report: Callable,
    choose: Callable,
) -> dict[int, Split]:
    """Map partitions with ``report``, shuffle by node and collect the splits ``choose`` selects.

    ``sizes`` gives the estimated shuffle bytes per node, used to assign nodes to tasks.
    """
    requests, task_id, task_bytes = [], 0, 0
    for node_id in sorted(sizes, key=sizes.get, reverse=True):
        if task_bytes >= _BYTES_PER_TASK:
            task_id, task_bytes = task_id + 1, 0
        requests.append((node_id, _path_to(node_id, known), task_id))
        task_bytes += sizes[node_id]
    partials_rdd = blocks.mapPartitionsWithIndex(
        partial(report, nodes=requests, search=search)
    )
    if blocks.getNumPartitions() > 1:
        partials_rdd = partials_rdd.partitionBy(task_id + 1, int)
    return partials_rdd.mapPartitions(partial(choose, search=search)).collectAsMap()


def _path_to(node_id: int, known: Mapping[int, Split]) -> Path:
    path_nodes = (
        node_id >> shift for shift in reversed(range(node_id.bit_length() - 1))
    )
    return tuple((*known[node // 2][1:3], node % 2 == 0) for node in path_nodes)
