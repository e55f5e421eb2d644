"""Tests for ensemble selection, public/private split gains and campaign output files."""

import json
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from ebbwatch.execution import create_small_dataframe
from ebbwatch.operators.gain import with_outcomes
from ebbwatch.operators.sampling import stratified_splits
from ebbwatch.operators.split_gains import split_gains
from ebbwatch.plans import profit
from ebbwatch.plans.importance import importance_pruning
from ebbwatch.sources.tables import read_scores, read_table
from tests.builders import SNAPSHOT_ARROW_SCHEMA, read_output_lines, peak_of, write_rows

MODELS = [f"exp_0{i}" for i in range(1, 6)]
MONTH = 202107


def compute_ensemble_statistics(bank, models):
    model_scores = [bank.scores_of(model, MONTH) for model in models]
    common_customers = set.intersection(*map(set, model_scores))
    mean_scores = {
        customer: round(fmean(scores[customer] for scores in model_scores), 12)
        for customer in common_customers
    }
    return peak_of(bank.outcomes(mean_scores, MONTH))


def test_writes_one_seed_statistics_document_per_experiment_and_month(
    spark, bank, store
):
    rows = profit.gain_stats_by_seed(spark, bank.path, store.root).collect()
    (line,) = read_output_lines(
        store, "seed_statistics", f"experimento=e/foto_mes={MONTH}"
    )
    cutoffs = {
        seed: stats["cliente"] for seed, stats in json.loads(line)["semillas"].items()
    }
    assert len(cutoffs) == 3
    assert cutoffs == {
        row.semilla: row.cliente for row in rows if row.foto_mes == MONTH
    }


def test_public_and_private_gains_match_reference_counts(spark, bank, store):
    actual = profit.public_private_gain(spark, bank.path, store.root).collect()
    assert len(actual) == len(MODELS) * 50 * 2
    assert store.read("split_gains").count() == 2 * len(actual)

    customers = bank.outcomes(bank.scores_of("exp_01", MONTH), MONTH)
    peak = peak_of(customers)
    labels = bank.labels([MONTH])
    rows = [(*row, labels[row[0], MONTH]) for row in customers]
    df = create_small_dataframe(
        spark, rows, "numero_de_cliente long, score double, hit int, label string"
    )
    subsets = defaultdict(list)
    for row in stratified_splits(df, ["label"]).collect():
        subsets[row.split_id, row.tipo].append(
            (-row.score, row.numero_de_cliente, row.hit)
        )

    for row in (row for row in actual if row.experimento == "exp_01"):
        assert (row.cliente, row.umbral) == (peak["cliente"], peak["umbral_optimo"])
        for subset, tenths in (("public", 3), ("private", 7)):
            ranked = sorted(subsets[row.split_id, subset])
            num_above_threshold = sum(
                -neg_score >= row.umbral for neg_score, _, _ in ranked
            )
            contacted = ranked[
                : (
                    num_above_threshold
                    if row.modo == "prob"
                    else row.cliente * tenths // 10
                )
            ]
            hits = sum(hit for _, _, hit in contacted)
            assert (row[f"contactos_{subset}"], row[f"aciertos_{subset}"]) == (
                len(contacted),
                hits,
            )
            gain = (800_000 * hits - 20_000 * len(contacted)) / (tenths / 10)
            assert row[f"ganancia_{subset}"] == pytest.approx(gain)


def test_split_histograms_match_numpy(spark, bank):
    scores = read_scores(spark, bank.path, "replica_scores")
    scored = with_outcomes(
        scores, read_table(spark, bank.path, "customer_months"), [MONTH]
    )
    gains = split_gains(scored, ["semilla"]).collect()
    histograms = defaultdict(list)
    for row in (
        profit.public_private_histogram(spark, bank.path, bins=7)
        .orderBy("bin")
        .collect()
    ):
        histograms[row.semilla, row.modo, row.tipo].append(row)

    assert len(histograms) == 2 * 2 * 2
    for (seed, mode, subset), bins in histograms.items():
        splits = [row for row in gains if (row.semilla, row.modo) == (seed, mode)]
        values = np.array([row[f"ganancia_{subset}"] for row in splits])
        bin_indices = np.minimum(
            np.floor(7 * (values - values.min()) / np.ptp(values)), 6
        )
        assert [row.n_splits for row in bins] == [
            Counter(bin_indices)[n] for n in range(7)
        ]
        edges = np.histogram_bin_edges(values, 7)
        assert [row.desde for row in bins] + [bins[-1].hasta] == pytest.approx(edges)


def test_pruning_drops_features_at_threshold_but_keeps_key_columns(
    spark, store, tmp_path
):
    importances = {
        1: {"mpayroll": 1, "foto_mes": 0, "gone": 0, "matm": 2, "x": 4997},
        2: {"matm": 0},
    }
    rows = [
        {"experimento": "e", "semilla": seed, "feature": name, "importance": value}
        for seed, features in importances.items()
        for name, value in features.items()
    ]
    write_rows(tmp_path / "feature_importances.parquet", rows)
    snapshot = {"numero_de_cliente": 1, "foto_mes": 202101}
    write_rows(tmp_path / "customer_months.parquet", [snapshot], SNAPSHOT_ARROW_SCHEMA)

    result_df = importance_pruning(spark, str(tmp_path), store.root, ("e", 1))

    assert sorted(result_df.collect()) == [
        ("e", 1, "gone", 0.0, False),
        ("e", 1, "mpayroll", 0.02, True),
    ]
    assert set(SNAPSHOT_ARROW_SCHEMA.names) - set(
        store.read("pruned_snapshots").columns
    ) == {"mpayroll"}
