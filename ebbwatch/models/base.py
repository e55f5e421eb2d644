"""Base interface for churn models."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.models.training_set import build_feature_vector
from ebbwatch.schema import SCORE
from ebbwatch.sources import files


@dataclass(frozen=True)
class Model(ABC):
    """A fitted model and its feature column names."""

    kind: ClassVar[str]
    features: Sequence[str]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the churn probability as a non-null ``predicted`` column, without a shuffle."""
        names = self.used_features()
        return df.withColumn(
            SCORE, self.score_of(build_feature_vector(df, names), names)
        )

    @abstractmethod
    def used_features(self) -> list[str]:
        """Return the features required for scoring. No other columns are read."""

    @abstractmethod
    def score_of(self, values: Column, names: Sequence[str]) -> Column:
        """Return the churn probability of a feature array. ``names`` must cover all used features."""

    @abstractmethod
    def predict_by_round(self, vectors: DataFrame, output_col: str) -> DataFrame:
        """Add the probabilities after each boosting round to rows from ``with_feature_vectors``."""

    @abstractmethod
    def first_rounds(self, num_rounds: int) -> Self:
        """Return the model truncated to its first ``num_rounds`` boosting rounds."""

    @abstractmethod
    def importances(self) -> list[float]:
        """Return the feature importances, with 0 for unused features."""

    @abstractmethod
    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: str, features: Sequence[str]) -> Self:
        """Load a model written by ``save``."""


@dataclass(frozen=True)
class ConstantModel(Model):
    """Fallback that predicts a constant probability when the training data is missing a class."""

    kind: ClassVar[str] = "constant"
    probability: float

    def used_features(self) -> list[str]:
        return []

    def score_of(self, values: Column, names: Sequence[str]) -> Column:
        return F.lit(self.probability)

    def predict_by_round(self, vectors: DataFrame, output_col: str) -> DataFrame:
        return vectors.withColumn(output_col, F.array(F.lit(self.probability)))

    def first_rounds(self, num_rounds: int) -> Self:
        return self

    def importances(self) -> list[float]:
        return [0.0] * len(self.features)

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_text(spark, f"{folder}/probability.txt", repr(self.probability))

    @classmethod
    def load(cls, spark: SparkSession, folder: str, features: Sequence[str]) -> Self:
        return cls(features, float(files.read_text(spark, f"{folder}/probability.txt")))
