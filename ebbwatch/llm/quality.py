"""Quality classifier: kernel ridge regression on document statistics with isotonic calibration.

Random Fourier features approximate a Gaussian kernel, so the fit is linear: each partition
accumulates its normal equations, Spark aggregates them, and only one small system per fold is
collected to the driver. Isotonic regression on the out-of-fold scores then maps ridge scores to
probabilities. All labelled documents are used, and no text is shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.execution import checkpoint, fits_broadcast
from ebbwatch.llm.frames import DOC_ID, TEXT, coalesce_by_row_count, map_texts
from ebbwatch.llm.kernels.text_statistics import STATISTICS, text_statistics

ACCEPT_THRESHOLD = 0.7

_NUM_FOLDS = 4
_EXAMPLES_PER_TASK = 50_000
_EXAMPLES_PER_BATCH = 2048
# Ridge scores are clipped to [-1, 2] and rounded to this step to bound the calibration table size.
_CALIBRATION_STEP = 0.001
_SCORE_DIGITS = 6


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, feature_count: int, seed: int) -> Self:
        """Sample a feature map, given the kernel's standard deviation for each statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), feature_count)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * math.pi, feature_count))

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Return one feature row per non-null statistics array, ending in 1 for the intercept."""
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        features = np.cos(inputs @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve from ridge score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, text: Column | str = TEXT) -> Column:
        """Return the probability of label 1 for the full text, or 0 if null or without words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            statistics = text_statistics(texts)
            raw_scores = self.features.of(statistics) @ self.weights
            scores = np.zeros(len(texts))
            has_words = statistics.is_valid().to_numpy(zero_copy_only=False)
            scores[has_words] = np.interp(
                raw_scores, self.ridge_scores, self.probabilities
            )
            return pa.array(scores.round(_SCORE_DIGITS))

        return map_texts(text, score_batch, "double")

    def score(self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 at or above the threshold). Reads only ``text``."""
        scored_df = docs.withColumn("score", self.probability())
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def accepted(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at or above the threshold, without adding columns."""
        return docs.filter(self.probability() >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    feature_count: int = 256,
    bandwidth: float = 1.0,
    penalty: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on all documents that contain words and are labelled 0 or 1.

    Other label values, null labels and null ids are ignored. Multiple labels for a ``doc_id`` are
    averaged, and documents are not deduplicated. With only one class, every text with words is
    assigned that class. With no examples it is assigned 1, so nothing is rejected without evidence.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and the label column.
        label_col: Name of the label column.
        feature_count: Number of random Fourier features.
        bandwidth: Kernel bandwidth, as a multiple of a document's typical distance from the mean.
        penalty: L2 regularisation strength.
        seed: Random seed for the feature map.
    """
    examples = _build_training_examples(docs, labels, label_col)
    stddevs = (
        F.stddev_pop(F.col("statistics")[index]) for index in range(len(STATISTICS))
    )
    min_label, max_label, *stddevs = examples.select(
        F.min("label"), F.max("label"), *stddevs
    ).first()
    # The lower bound prevents a near-constant statistic from dominating distances.
    scales = np.array([max(stddev or 0.0, 0.05) for stddev in stddevs])
    features = FourierFeatures.draw(
        scales * bandwidth * math.sqrt(len(scales)), feature_count, seed
    )
    if min_label == max_label:
        constant = np.array([1.0 if min_label is None else min_label])
        return QualityModel(
            features, np.zeros(feature_count + 1), np.zeros(1), constant
        )

    fold_equations = _build_normal_equations(examples, features)
    total = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total - fold, penalty) for fold in fold_equations]
    )
    curve = _fit_calibration_curve(examples, features, out_of_fold_weights)
    return QualityModel(features, _solve_ridge(total, penalty), *curve)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Checkpoint the statistics and labels, then assign folds. Duplicate texts share a fold."""
    valid_labels = labels.select(DOC_ID, F.col(label_col).cast("double").alias("label"))
    valid_labels = valid_labels.filter(F.col("label").isin(0, 1))
    valid_labels = checkpoint(
        valid_labels.groupBy(DOC_ID).agg(F.avg("label").alias("label"))
    )
    statistics = map_texts(TEXT, text_statistics, "array<double>").alias("statistics")
    texts = docs.select(DOC_ID, TEXT)
    if fits_broadcast(valid_labels):
        examples = texts.join(F.broadcast(valid_labels), DOC_ID).select(
            statistics, "label"
        )
    else:
        examples = (
            texts.select(DOC_ID, statistics)
            .join(valid_labels.hint("merge"), DOC_ID)
            .drop(DOC_ID)
        )
    examples = checkpoint(examples).filter(F.col("statistics").isNotNull())
    fold = F.pmod(F.xxhash64("statistics"), F.lit(_NUM_FOLDS))
    return coalesce_by_row_count(examples.withColumn("fold", fold), _EXAMPLES_PER_TASK)


def _iter_minibatches(
    batches: Iterable[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _EXAMPLES_PER_BATCH):
            rows = batch.slice(start, _EXAMPLES_PER_BATCH)
            yield features.of(rows["statistics"]), rows["label"].to_numpy(), rows[
                "fold"
            ].to_numpy()


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented Gram matrix ``[X.T @ X | X.T @ y]`` for each fold."""
    shape = (_NUM_FOLDS, len(features.phases) + 1, len(features.phases) + 2)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for matrix, labels, folds in _iter_minibatches(batches, features):
            for fold in range(_NUM_FOLDS):
                mask = folds == fold
                sums[fold] += matrix[mask].T @ np.column_stack(
                    [matrix[mask], labels[mask]]
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("cell")["value"].to_numpy().reshape(shape)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    gram = equations[:, :-1]
    moments = equations[:, -1]
    return np.linalg.solve(gram + penalty * np.eye(len(gram)), moments)


def _fit_calibration_curve(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def score_out_of_fold(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for matrix, labels, folds in _iter_minibatches(batches, features):
            ridge_scores = np.clip(
                (matrix * out_of_fold_weights[folds]).sum(axis=1), -1, 2
            )
            binned_scores = (
                np.round(ridge_scores / _CALIBRATION_STEP) * _CALIBRATION_STEP
            )
            yield pa.record_batch({"ridge": binned_scores, "label": labels})

    bins_df = (
        examples.mapInArrow(score_out_of_fold, "ridge double, label double")
        .groupBy("ridge")
        .agg(
            F.avg("label").alias("label"), F.count("*").cast("double").alias("examples")
        )
    )
    curve = IsotonicRegression(featuresCol="ridge", weightCol="examples").fit(
        checkpoint(bins_df)
    )
    return curve.boundaries.toArray(), curve.predictions.toArray()
