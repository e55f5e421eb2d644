"""Tests for model scores and column pruning, using manually constructed trees."""

import math

import pytest

from ebbwatch.models.base import ConstantModel
from ebbwatch.models.learning import score_with_models
from ebbwatch.models.trees import Node, TreeModel
from ebbwatch.schema import SCORE


def make_stump(
    feature: int, threshold: float, left_value: float, right_value: float
) -> list[Node]:
    return [Node(0.0, feature, threshold, 1, 2), Node(left_value), Node(right_value)]


MODELS = {
    "both": TreeModel(
        ("tenure", "idle", "balance"),
        -1.0,
        (make_stump(2, 5, 1, 2), make_stump(0, 1, 0, 4)),
    ),
    "one": TreeModel(("idle", "tenure"), 0.0, (make_stump(1, 2, -3, 3),)),
    "no_split": TreeModel(("idle",), 1.0, ([Node(0.5)],)),
    "constant": ConstantModel(("idle",), 0.5),
}
EXPECTED_LOG_ODDS = {
    "both": [1, 4, 4],
    "one": [-3, -3, 3],
    "no_split": [1.5] * 3,
    "constant": [0] * 3,
}


def expected(name: str):
    return pytest.approx(
        [1 / (1 + math.exp(-log_odds)) for log_odds in EXPECTED_LOG_ODDS[name]]
    )


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("scoring") / "rows")
    values = [(1, 1, 7, 9.0), (2, 2, 7, None), (3, 3, 7, 5.0)]
    df = spark.createDataFrame(values, "id int, tenure int, idle int, balance double")
    df.write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", MODELS)
def test_single_model_returns_expected_scores(rows, name):
    assert [
        row[SCORE] for row in MODELS[name].score(rows).sort("id").collect()
    ] == expected(name)
    scored_df = score_with_models(rows, {name: MODELS[name]}, ["id"])
    assert [row[name] for row in scored_df.sort("id").collect()] == expected(name)


def test_models_with_different_features_share_a_feature_vector(rows):
    scored_rows = score_with_models(rows, MODELS, ["id"]).sort("id").collect()
    for name in MODELS:
        assert [row[name] for row in scored_rows] == expected(name)


def test_unused_feature_columns_are_pruned(rows, capsys):
    score_with_models(rows, {"both": MODELS["both"]}, ["id"]).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<id:int,tenure:int,balance:double>" in plan
    assert "lambdafunction" not in plan
