"""Learner-independent representation of boosted trees as lists of nodes."""

import json
import struct
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import starmap
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.execution import create_small_dataframe
from ebbwatch.functions.numbers import sigmoid
from ebbwatch.models.base import Model
from ebbwatch.models.training_set import MISSING_SENTINEL, select_features_by_index
from ebbwatch.models.tree_batches import LEAF, build_leaf_sum_function
from ebbwatch.sources import files

NODE_SCHEMA = """
    arbol int, nodo int, feature string, umbral double, nulos_izquierda boolean, izquierda int,
    derecha int, n_filas bigint, valor double
"""


class Node(NamedTuple):
    """A tree node with its training row count. Rows at or below the threshold go left."""

    value: float
    feature: int = LEAF
    threshold: float = 0.0
    left: int = 0
    right: int = 0
    rows: int = 0


class PackedTree(Sequence[Node]):
    """Nodes packed into 36 bytes each, so many models with thousands of leaves fit in memory."""

    _LAYOUT = struct.Struct("=didiiq")

    def __init__(self, nodes: Iterable[Sequence[float]]) -> None:
        self._packed = b"".join(starmap(self._LAYOUT.pack, nodes))

    def __len__(self) -> int:
        return len(self._packed) // self._LAYOUT.size

    def __getitem__(self, index: int | slice) -> Node | list[Node]:
        if isinstance(index, slice):
            return list(self)[index]
        offset = range(len(self))[index] * self._LAYOUT.size
        return Node(*self._LAYOUT.unpack_from(self._packed, offset))

    def __iter__(self) -> Iterator[Node]:
        return starmap(Node, self._LAYOUT.iter_unpack(self._packed))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Sequence) and list(self) == list(other)


@dataclass(frozen=True)
class TreeModel(Model):
    """A tree ensemble whose churn log-odds are ``base_margin`` plus one leaf value per tree."""

    kind: ClassVar[str] = "trees"
    base_margin: float
    trees: Sequence[Sequence[Node]] = ()

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return len(self.trees)

    def shifted(self, log_odds: float) -> Self:
        """Return a copy of the model with a constant offset added to its log-odds."""
        return replace(self, base_margin=self.base_margin + log_odds)

    def used_features(self) -> list[str]:
        return [self.features[index] for index in _get_split_features(self.trees)]

    def score_of(self, vector: Column, names: Sequence[str]) -> Column:
        position_by_name = {name: position for position, name in enumerate(names)}
        feature_positions = {
            index: position_by_name[self.features[index]]
            for index in _get_split_features(self.trees)
        }
        return sigmoid(
            self.base_margin + _sum_leaf_values(self.trees, vector, feature_positions)
        )

    def predict_by_round(self, vectors_df: DataFrame, output_col: str) -> DataFrame:
        margins_df = vectors_df.withColumn(
            output_col, cumulative_margins_by_round(self.trees)
        )
        probabilities = F.transform(
            output_col, lambda margin: sigmoid(self.base_margin + margin)
        )
        return margins_df.withColumn(output_col, probabilities)

    def first_rounds(self, rounds: int) -> Self:
        return replace(self, trees=self.trees[:rounds])

    def importances(self) -> list[float]:
        """Sum the training rows at each feature's splits, so splits near the root weigh more."""
        rows_by_feature = Counter()
        for node in (node for tree in self.trees for node in tree):
            rows_by_feature[node.feature] += node.rows
        return [float(rows_by_feature[index]) for index in range(len(self.features))]

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, for auditing and scoring the trees without this library."""

        def node_to_row(node: Node) -> tuple:
            if node.feature == LEAF:
                return (None, None, None, None, None, node.rows, node.value)
            split = (
                self.features[node.feature],
                node.threshold,
                node.threshold >= MISSING_SENTINEL,
            )
            return (*split, node.left, node.right, node.rows, None)

        rows = (
            (tree_number, node_index, *node_to_row(node))
            for tree_number, tree in enumerate(self.trees, 1)
            for node_index, node in enumerate(tree)
        )
        return create_small_dataframe(spark, rows, NODE_SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> None:
        content = {"base_margin": self.base_margin, "trees": self.trees}
        files.write_text(
            spark, f"{folder}/trees.json", json.dumps(content, default=list)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, features: Sequence[str]) -> Self:
        content = json.loads(files.read_text(spark, f"{folder}/trees.json"))
        trees = tuple(map(PackedTree, content["trees"]))
        return cls(features, content["base_margin"], trees)


def cumulative_margins_by_round(trees: Sequence[Sequence[Node]]) -> Column:
    """Return the cumulative log-odds after each tree, excluding the base margin.

    The ``features`` array must be materialized.
    """
    split_features = _get_split_features(trees)
    feature_positions = {
        index: position for position, index in enumerate(split_features)
    }
    return _sum_leaf_values(
        trees,
        select_features_by_index(split_features),
        feature_positions,
        by_round=True,
    )


def _get_split_features(trees: Sequence[Sequence[Node]]) -> list[int]:
    return sorted({node.feature for tree in trees for node in tree} - {LEAF})


def _sum_leaf_values(
    trees: Sequence[Sequence[Node]],
    vector: Column,
    feature_positions: Mapping[int, int],
    by_round: bool = False,
) -> Column:
    if not feature_positions and not by_round:
        return F.lit(sum((tree[0].value for tree in trees), 0.0))
    # Trees with thousands of leaves are too large to be compiled as CASE expressions.
    leaf_sum_fn = build_leaf_sum_function(trees, feature_positions, by_round)
    return F.arrow_udf(leaf_sum_fn, "array<double>" if by_round else "double")(vector)
