"""Fit, persist and score models of any type."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.execution import create_small_dataframe
from ebbwatch.models.base import ConstantModel, Model
from ebbwatch.models.gradient import fit_gradient
from ebbwatch.models.newton import boost
from ebbwatch.models.settings import GRADIENT, DEFAULT_TREE_SETTINGS, TreeSettings
from ebbwatch.models.training_set import VECTOR, TrainingSet, build_feature_vector
from ebbwatch.models.trees import TreeModel
from ebbwatch.operators.sampling import NOISE_PREFIX
from ebbwatch.sources.store import OutputStore

_MODEL_CLASSES = {
    model_class.kind: model_class for model_class in (ConstantModel, TreeModel)
}


def fit_model(
    training_set: TrainingSet, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> Model:
    """Fit the configured learner, or a constant model if either class is missing.

    The log-odds are corrected for undersampling, so scores are probabilities for the full
    customer population.
    """
    if settings.learner == GRADIENT and training_set.has_both_classes:
        return fit_gradient(training_set, settings.for_rows(training_set.size))
    *_, final_model = fit_by_round(training_set, settings)
    return final_model


def fit_by_round(training_set: TrainingSet, settings: TreeSettings) -> Iterator[Model]:
    """Like ``fit_model`` with a leaf-wise learner, but lazily yield the model after each round."""
    if not training_set.has_both_classes:
        return repeat(
            ConstantModel(training_set.features, training_set.positive_rate),
            settings.rounds,
        )
    models = boost(training_set, settings.leaf_wise().for_rows(training_set.size))
    return (model.shifted(training_set.thinning_log_odds) for model in models)


def score_with_models(
    df: DataFrame, models: Mapping[str, Model], kept: Sequence[str]
) -> DataFrame:
    """Return the ``kept`` columns plus one churn probability column per model, in a single pass.

    The models share one feature vector per row, limited to the features they split on.
    """
    used_features = sorted(
        {name for model in models.values() for name in model.used_features()}
    )
    scores = (
        model.score_of(F.col(VECTOR), used_features).alias(name)
        for name, model in models.items()
    )
    return df.select(
        *kept, build_feature_vector(df, used_features).alias(VECTOR)
    ).select(*kept, *scores)


def build_importance_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return feature importances in descending order, with percentages and a noise flag."""
    importances = dict(zip(model.features, model.importances(), strict=True))
    total = sum(importances.values()) or 1.0
    ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
    return create_small_dataframe(
        spark,
        (
            (
                name,
                name.startswith(NOISE_PREFIX),
                importance,
                100 * importance / total,
                rank,
            )
            for rank, (name, importance) in enumerate(ranked)
        ),
        "feature string, es_canarito boolean, importance double, importance_pct double,"
        " posicion int",
    ).coalesce(1)


def save_model(
    store: OutputStore, name: str, model: Model, fingerprint: str | None = None
) -> None:
    """Save the model and feature list to ``models``, and its importances to ``importances``."""
    importance_df = build_importance_table(store.spark, model)
    store.child("importances").write_csv(name, importance_df)
    metadata = {
        "kind": model.kind,
        "features": list(model.features),
        "made_from": fingerprint,
    }
    with store.child("models").new_version(name, **metadata) as folder:
        model.save(store.spark, folder)


def has_model(store: OutputStore, name: str, fingerprint: str) -> bool:
    """Return whether the named model was saved with the given fingerprint."""
    return store.child("models").is_current(name, fingerprint)


def load_model(store: OutputStore, name: str) -> Model:
    """Load the latest version of a saved model."""
    version = store.child("models").latest(name)
    kind = version.metadata["kind"]
    features = version.metadata["features"]
    return _MODEL_CLASSES[kind].load(store.spark, version.path, features)
