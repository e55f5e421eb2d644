"""Executor-side batch scoring for trees represented as lists of nodes."""

import sys
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1


def build_leaf_sum_function(
    trees: Sequence[Sequence[Sequence[float]]],
    feature_positions: Mapping[int, int],
    by_round: bool,
) -> Callable:
    """Return a function that sums the trees' leaf values for each feature array in a batch.

    ``feature_positions`` maps each feature index to its position in the array. With ``by_round``,
    the function returns the cumulative sum after each tree. Each node starts with
    ``(value, feature, threshold, left, right)``, where ``feature`` is ``LEAF`` for leaf nodes.
    """
    node_tables = [
        [np.array(field) for field in zip(*nodes, strict=True)][:5] for nodes in trees
    ]
    for table in node_tables:
        table.append(
            np.array([feature_positions.get(feature, LEAF) for feature in table[1]])
        )

    def sum_leaf_values(batch: pa.Array) -> pa.Array:
        flat_values = batch.values.to_numpy()
        row_offsets = batch.offsets.to_numpy()[:-1]
        leaf_values = np.empty((len(batch), len(node_tables)))
        for tree_index, (value, feature, threshold, left, right, position) in enumerate(
            node_tables
        ):
            node_indices = np.zeros(len(batch), dtype=np.int64)
            while (active_rows := np.flatnonzero(feature[node_indices] != LEAF)).size:
                active_nodes = node_indices[active_rows]
                goes_left = (
                    flat_values[row_offsets[active_rows] + position[active_nodes]]
                    <= threshold[active_nodes]
                )
                node_indices[active_rows] = np.where(
                    goes_left, left[active_nodes], right[active_nodes]
                )
            leaf_values[:, tree_index] = value[node_indices]
        cumulative_sums = leaf_values.cumsum(axis=1)
        if not by_round:
            return pa.array(cumulative_sums[:, -1])
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(node_tables), cumulative_sums.ravel()
        )

    return sum_leaf_values
