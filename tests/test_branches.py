"""Tests that deep trees need few Spark jobs and are the same across split-finding strategies."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from ebbwatch.models import newton
from ebbwatch.models.learning import fit_model
from ebbwatch.models.settings import NEWTON, TreeSettings
from ebbwatch.models.training_set import TrainingSet

TREE_SETTINGS = TreeSettings(
    NEWTON, 2, min_data_in_leaf=150, feature_fraction=1.0, bagging_fraction=0.9
)


@pytest.fixture(scope="module")
def training(spark):
    """Return synthetic customers whose churn probability rises with the product of two features."""
    features = (f"pmod(xxhash64(id, '{name}'), 1000) as {name}" for name in "abc")
    label = "if(a * b > pmod(xxhash64(id), 1000000), 'BAJA+2', 'Continua') as clase_ternaria"
    keys = "id as numero_de_cliente", "202101 as foto_mes"
    return TrainingSet.of(spark.range(6000).selectExpr(*keys, *features, label))


def test_small_nodes_do_not_trigger_a_job_per_level(spark, training):
    fit_model(training, replace(TREE_SETTINGS, rounds=1))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "deep trees")
    trees = fit_model(training, replace(TREE_SETTINGS, num_leaves=9999)).trees
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert min(map(len, trees)) > 40
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("deep trees")) == 2


@pytest.mark.parametrize(("leaves", "branch_rows"), [(5, 0), (9, 2500), (9999, 2500)])
def test_histogram_and_branch_methods_build_same_trees(
    training, monkeypatch, leaves, branch_rows
):
    settings = replace(TREE_SETTINGS, num_leaves=leaves, lambda_l1=0.5, lambda_l2=2.0)
    expected = fit_model(training, settings).trees
    monkeypatch.setattr(newton, "_MAX_BRANCH_CELLS", 3 * branch_rows)
    monkeypatch.setattr(newton, "_BYTES_PER_TASK", 5000)
    for tree, expected_tree in zip(
        fit_model(training, settings).trees, expected, strict=True
    ):
        assert np.array(list(tree)) == pytest.approx(
            np.array(list(expected_tree)), abs=1e-12
        )


def test_skips_split_search_for_children_of_final_split(training, monkeypatch):
    monkeypatch.setattr(newton, "_MAX_BRANCH_CELLS", 0)
    monkeypatch.setattr(newton, "_examine", examine_spy := Mock(wraps=newton._examine))
    (tree,) = fit_model(training, replace(TREE_SETTINGS, rounds=1, num_leaves=2)).trees
    assert (len(tree), examine_spy.call_count) == (3, 1)


def test_min_gain_pruning_at_leaf_limit_does_not_change_trees(training, monkeypatch):
    settings = replace(TREE_SETTINGS, rounds=4, num_leaves=5)
    expected = fit_model(training, settings).trees
    monkeypatch.setattr(newton, "_MAX_BRANCH_CELLS", 3 * 1300)
    monkeypatch.setattr(
        newton, "_finish_branches", finish_spy := Mock(wraps=newton._finish_branches)
    )
    for tree, expected_tree in zip(
        fit_model(training, settings).trees, expected, strict=True
    ):
        assert np.array(list(tree)) == pytest.approx(
            np.array(list(expected_tree)), abs=1e-12
        )
    assert any(call.args[1].least_gain > 0 for call in finish_spy.call_args_list)
