"""Hyperparameters for the boosted-tree learners."""

from dataclasses import dataclass, replace
from typing import Self

from ebbwatch.campaign import SAMPLING_SEED

GRADIENT = "gradient"
NEWTON = "newton"
CANARY = "canary"

_LARGE_TRAINING_SET_ROWS = 50_000
_LARGE_LEAF, _SMALL_LEAF = 500, 20


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters.

    Attributes:
        learner: ``gradient`` for Spark ML's gradient-boosted trees, ``newton`` for leaf-wise
            (best-first) trees, or ``canary`` for leaf-wise trees that stop splitting a node when
            a noise feature has the best split.
        rounds: Number of trees.
        learning_rate: Shrinkage factor applied to each tree's output.
        num_leaves: Maximum leaves per tree. Must be a power of two for the ``gradient`` learner,
            which grows trees level-wise.
        min_data_in_leaf: Minimum rows per leaf. Defaults to 20, or 500 for training sets of at
            least 50,000 rows.
        feature_fraction: Fraction of features sampled as split candidates.
        bagging_fraction: Fraction of rows sampled for each tree.
        lambda_l1: L1 regularization on leaf values. Not supported by the ``gradient`` learner.
        lambda_l2: L2 regularization on leaf values. Not supported by the ``gradient`` learner.
        max_bins: Maximum number of bins per feature.
        gradient_bound: Maximum absolute leaf value of a ``canary`` tree, in log-odds.
        seed: Random seed for feature and row sampling.
    """

    learner: str = GRADIENT
    rounds: int = 33
    learning_rate: float = 0.1
    num_leaves: int = 16
    min_data_in_leaf: int | None = None
    feature_fraction: float = 0.5
    bagging_fraction: float = 1.0
    lambda_l1: float = 0.0
    lambda_l2: float = 0.0
    max_bins: int = 31
    gradient_bound: float = 0.4
    seed: int = SAMPLING_SEED

    def __post_init__(self) -> None:
        is_level_wise = self.learner == GRADIENT
        is_power_of_two = self.num_leaves.bit_count() == 1
        checks = {
            "learner": self.learner in (GRADIENT, NEWTON, CANARY),
            "rounds": self.rounds >= 1,
            "learning_rate": 0 < self.learning_rate <= 1,
            "num_leaves": self.num_leaves >= 2
            and (is_power_of_two or not is_level_wise),
            "min_data_in_leaf": self.min_data_in_leaf is None
            or self.min_data_in_leaf >= 1,
            "feature_fraction": 0 < self.feature_fraction <= 1,
            "bagging_fraction": 0 < self.bagging_fraction <= 1,
            "lambda_l1": self.lambda_l1 == 0
            or (self.lambda_l1 > 0 and not is_level_wise),
            "lambda_l2": self.lambda_l2 == 0
            or (self.lambda_l2 > 0 and not is_level_wise),
            "max_bins": self.max_bins >= 2,
            "gradient_bound": self.gradient_bound > 0,
        }
        if invalid := [
            f"{name}={getattr(self, name)!r}" for name, ok in checks.items() if not ok
        ]:
            raise ValueError(f"Unusable tree settings: {', '.join(invalid)}")

    def for_rows(self, num_rows: int) -> Self:
        """Return a copy with ``min_data_in_leaf``, if unset, derived from the training set size."""
        default_min_rows = (
            _LARGE_LEAF if num_rows >= _LARGE_TRAINING_SET_ROWS else _SMALL_LEAF
        )
        return replace(self, min_data_in_leaf=self.min_data_in_leaf or default_min_rows)

    def leaf_wise(self) -> Self:
        """Return settings for a leaf-wise learner, replacing ``gradient`` with ``newton``.

        Leaf-wise learners support any leaf limit, regularization and early stopping.
        """
        return replace(self, learner=NEWTON) if self.learner == GRADIENT else self


DEFAULT_TREE_SETTINGS = TreeSettings()
CANARY_TREE_SETTINGS = TreeSettings(learner=CANARY, learning_rate=1.0, num_leaves=9999)
PENALISED_TREE_SETTINGS = TreeSettings(
    learner=NEWTON, num_leaves=12, lambda_l1=1.0, lambda_l2=10.0
)
