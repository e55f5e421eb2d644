"""Test the Newton learner's leaf limits, regularization, tree depth and node table audit."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.models.learning import fit_model, load_model
from ebbwatch.models.settings import CANARY_TREE_SETTINGS, NEWTON, TreeSettings
from ebbwatch.models.training_set import TrainingSet
from ebbwatch.models.tree_batches import LEAF
from ebbwatch.operators.sampling import with_noise_columns


@pytest.fixture(scope="module")
def bits(spark):
    """Build synthetic customers with twelve flags, who churn if most of the first nine are set."""
    flags = [F.getbit("id", F.lit(bit)).alias(f"flag_{bit}") for bit in range(12)]
    is_churner = F.bit_count(F.col("id") % 512) > 4
    label = F.when(is_churner, "BAJA+2").otherwise("Continua").alias("clase_ternaria")
    keys = F.col("id").alias("numero_de_cliente"), F.lit(202101).alias("foto_mes")
    return TrainingSet.of(
        with_noise_columns(spark.range(8192).select(*keys, label, *flags))
    )


def get_leaves(tree):
    return [node for node in tree if node.feature == LEAF]


def get_tree_depth(tree, index=0):
    node = tree[index]
    return (
        0
        if node.feature == LEAF
        else 1
        + max(
            get_tree_depth(tree, child_index) for child_index in (node.left, node.right)
        )
    )


def test_leaf_count_matches_limit_and_regularization_shrinks_leaf_values(bits):
    def fit_leaves(**overrides):
        settings = TreeSettings(
            NEWTON, 1, min_data_in_leaf=5, feature_fraction=1.0, **overrides
        )
        return get_leaves(fit_model(bits, settings).trees[0])

    assert [len(fit_leaves(num_leaves=limit)) for limit in (64, 72)] == [64, 72]
    baseline = fit_leaves(num_leaves=2)
    regularized = fit_leaves(num_leaves=2, lambda_l1=60.0, lambda_l2=976.0)
    # Each leaf has 4,096 rows with Hessian 1/4, and a churner count 560 above or below half.
    assert [node.value for node in baseline] == pytest.approx(
        [-56 / 1024, 56 / 1024], rel=1e-3
    )
    assert [node.value for node in regularized] == pytest.approx(
        [-50 / 2000, 50 / 2000], rel=1e-3
    )


def test_only_canaries_limit_tree_depth(bits):
    settings = replace(
        CANARY_TREE_SETTINGS, rounds=1, min_data_in_leaf=5, feature_fraction=1.0
    )
    assert get_tree_depth(fit_model(bits, settings).trees[0]) == 9


def test_bagging_resamples_rows_for_each_tree(bits):
    trees = fit_model(
        bits, TreeSettings(NEWTON, 3, num_leaves=2, bagging_fraction=0.25)
    ).trees
    sample_sizes = [tree[0].rows for tree in trees]
    assert len(set(sample_sizes)) > 1 and sample_sizes == pytest.approx(
        [2048] * 3, rel=0.08
    )


def test_tree_can_split_on_very_sparse_features(spark):
    # Each synthetic feature is 0 except for two churners and two non-churners of opposite sign.
    customer = F.col("id")
    sparse_features = [
        F.when(customer.isin(n, n + 4), (-1) ** n)
        .when(customer.isin(n + 8, n + 12), -((-1) ** n))
        .otherwise(0)
        .alias(f"rare_{n}")
        for n in range(4)
    ]
    label = F.when(customer < 8, "BAJA+2").otherwise("Continua").alias("clase_ternaria")
    keys = customer.alias("numero_de_cliente"), F.lit(202101).alias("foto_mes")
    training_set = TrainingSet.of(
        spark.range(100_000).select(*keys, label, *sparse_features)
    )
    settings = TreeSettings(
        NEWTON, 1, num_leaves=5, min_data_in_leaf=2, feature_fraction=1.0
    )
    (tree,) = fit_model(training_set, settings).trees
    assert sorted(node.feature for node in tree if node.feature != LEAF) == [0, 1, 2, 3]
    assert sorted(node.rows for node in get_leaves(tree)) == [2, 2, 2, 2, 99_992]


def test_bin_edges_are_exact_quantiles_and_isolate_frequent_values(spark):
    columns = {
        "numero_de_cliente": "id",
        "foto_mes": "202101",
        "clase_ternaria": "if(id < 100, 'BAJA+2', 'Continua')",
        "even": "id",
        "mostly_20": "if(id between 20 and 989, 20, id)",
        "constant": "7",
    }
    df = spark.range(1000).selectExpr(
        *(f"{sql} as {name}" for name, sql in columns.items())
    )
    training_set = TrainingSet.of(df)
    fit_model(training_set, TreeSettings(NEWTON, 1, num_leaves=2, max_bins=5))
    assert [edges.tolist() for edges in training_set.bin_edges[5]] == [
        [199.5, 399.5, 599.5, 799.5],
        [9.5, 19.5, 505],
        [],
    ]
