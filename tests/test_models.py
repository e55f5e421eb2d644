"""Test the learners and model jobs on held-out months of the synthetic bank data."""

from dataclasses import replace

import numpy as np
import pytest

from ebbwatch import campaign
from ebbwatch.models import learning
from ebbwatch.models.settings import CANARY_TREE_SETTINGS, TreeSettings
from ebbwatch.models.training_set import TrainingSet, with_feature_vectors
from ebbwatch.operators.sampling import with_noise_columns
from ebbwatch.plans.model_inputs import load_train_test_rows
from ebbwatch.schema import LABEL_COLUMNS
from ebbwatch.sources.tables import read_snapshots

GOOD_AUC = 0.8
SMALL_MODEL_SETTINGS = TreeSettings(rounds=3)


@pytest.fixture(scope="module")
def rows(spark, bank):
    train_df, test_df = load_train_test_rows(
        spark, bank.path, campaign.TRAIN_MONTHS, [202107]
    )
    return with_noise_columns(train_df), with_noise_columns(test_df)


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet.of(rows[0])


def test_features_exclude_keys_labels_and_personal_loans(training):
    excluded = {
        "numero_de_cliente",
        "foto_mes",
        "mprestamos_personales",
        *LABEL_COLUMNS,
    }
    assert len(training.features) == 155 and not excluded & set(training.features)


@pytest.mark.parametrize(
    "settings", [SMALL_MODEL_SETTINGS, replace(CANARY_TREE_SETTINGS, rounds=3)]
)
def test_model_can_be_saved_and_truncated(rows, training, bank, store, settings):
    model = learning.fit_model(training, settings)
    learning.save_model(store, "whole", model)
    learning.save_model(store, "cut", model.first_rounds(2))
    models = {
        "predicted": model,
        "whole": learning.load_model(store, "whole"),
        "cut": learning.load_model(store, "cut"),
        "shorter": learning.fit_model(training, replace(settings, rounds=2)),
    }
    join_keys = ["numero_de_cliente"]
    round_scores_df = model.predict_by_round(
        with_feature_vectors(rows[1], model.features), "rounds"
    )
    actual = (
        learning.score_with_models(rows[1], models, join_keys)
        .join(round_scores_df, join_keys)
        .collect()
    )

    assert bank.auc(actual, 202107) > GOOD_AUC
    for row in actual:
        assert row.whole == row.predicted == pytest.approx(row.rounds[2])
        assert row.cut == pytest.approx(row.rounds[1]) == row.shorter


def test_fit_is_independent_of_row_order(rows, training):
    reordered = TrainingSet.of(rows[0].orderBy("mrentabilidad").repartition(7))
    first, second = (
        learning.fit_model(dataset, SMALL_MODEL_SETTINGS)
        for dataset in (training, reordered)
    )
    assert first.importances() == pytest.approx(second.importances())


def test_canaries_stop_tree_growth_and_node_values_are_bounded(rows, training):
    settings = replace(CANARY_TREE_SETTINGS, rounds=2, feature_fraction=1.0)
    model = learning.fit_model(training, settings)
    used_features = {
        name
        for name, importance in zip(model.features, model.importances(), strict=True)
        if importance
    }
    assert "ctrx_quarter" in used_features and not any(
        name.startswith("canarito") for name in used_features
    )
    assert (
        max(abs(node.value) for tree in model.trees for node in tree)
        == settings.gradient_bound
    )

    noise_training_set = TrainingSet.of(rows[0], ["canarito_1", "matm"])
    trees = learning.fit_model(
        noise_training_set, replace(CANARY_TREE_SETTINGS, rounds=5)
    ).trees
    assert [len(tree) for tree in trees] == [1] * 5
    with pytest.raises(ValueError, match="canarito"):
        learning.fit_model(replace(training, features=["matm"]), CANARY_TREE_SETTINGS)


@pytest.mark.parametrize(
    ("label", "probability"), [("Continua", 0), ("BAJA+2", 1), ("none", 0)]
)
def test_single_class_or_empty_training_set_yields_constant_score(
    rows, store, label, probability
):
    single_class_df = rows[0].filter(f"clase_ternaria = '{label}'")
    learning.save_model(
        store,
        "m",
        learning.fit_model(TrainingSet.of(single_class_df, ["ctrx_quarter"])),
    )
    scores_df = learning.load_model(store, "m").score(rows[1]).select("predicted")
    assert scores_df.distinct().collect() == [(probability,)]
