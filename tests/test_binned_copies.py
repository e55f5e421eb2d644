"""Tests for how often binned rows are persisted during training."""

from unittest.mock import patch

import pytest
from pyspark import RDD

from ebbwatch.models import newton
from ebbwatch.models.learning import fit_model
from ebbwatch.models.settings import NEWTON, TreeSettings
from ebbwatch.models.training_set import TrainingSet


@pytest.fixture
def training(spark):
    """Return synthetic customers with 256 features, labelled as churned when x0 + x1 is high."""
    features = (f"pmod(xxhash64(id, {i}), 100) as x{i}" for i in range(256))
    df = spark.range(500).selectExpr(
        "id as numero_de_cliente", "202101 as foto_mes", *features
    )
    label = "if(x0 + x1 > 120, 'BAJA+2', 'Continua') as clase_ternaria"
    return TrainingSet.of(df.selectExpr("*", label))


def spy_on_rdd_persist():
    return patch.object(RDD, "persist", autospec=True, side_effect=RDD.persist)


def test_wide_rows_are_not_persisted_every_round(training, monkeypatch):
    settings = TreeSettings(NEWTON, 14, num_leaves=4)
    with spy_on_rdd_persist() as persist_spy:
        trees = fit_model(training, settings).trees
    assert persist_spy.call_count == 4
    monkeypatch.setattr(newton, "_MAX_ROUNDS_PER_COPY", 1)
    assert fit_model(training, settings).trees == trees


def test_trials_share_one_persisted_rdd(training):
    with spy_on_rdd_persist() as persist_spy:
        for seed in range(3):
            fit_model(training, TreeSettings(NEWTON, 2, num_leaves=4, seed=seed))
    assert persist_spy.call_count == 1


def test_bagging_sample_within_branch_size_limit_avoids_shuffle(training, monkeypatch):
    settings = TreeSettings(
        NEWTON, 2, num_leaves=4, feature_fraction=1.0, bagging_fraction=0.5
    )
    expected = fit_model(training, settings).trees
    monkeypatch.setattr(newton, "_MAX_BRANCH_CELLS", 300 * 256)
    with patch.object(RDD, "partitionBy", side_effect=AssertionError):
        assert fit_model(training, settings).trees == expected
