"""Tests for reusing bin edges across fits on the same training set."""

from unittest.mock import Mock

from ebbwatch.execution import run_concurrently
from ebbwatch.models import binning
from ebbwatch.models.learning import fit_model
from ebbwatch.models.settings import NEWTON, TreeSettings
from ebbwatch.models.training_set import TrainingSet


def test_concurrent_fits_compute_bin_edges_once(spark, monkeypatch):
    label = "if(id < 50, 'BAJA+2', 'Continua') as clase_ternaria"
    df = spark.range(200).selectExpr(
        "id as numero_de_cliente", "202101 as foto_mes", label, "id"
    )
    training = TrainingSet.of(df)
    monkeypatch.setattr(
        binning, "_bin_edges", bin_edges_spy := Mock(wraps=binning._bin_edges)
    )
    trials = [TreeSettings(NEWTON, 1, seed=seed) for seed in range(4)]
    run_concurrently(spark, lambda settings: fit_model(training, settings), trials)
    assert bin_edges_spy.call_count == 1
