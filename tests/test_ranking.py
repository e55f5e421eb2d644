"""Test sliced rankings and their gain statistics against a full in-memory sort."""

import random
from collections import defaultdict
from itertools import accumulate
from math import ceil

import pytest
from pyspark.sql import functions as F

from ebbwatch import execution
from ebbwatch.execution import create_small_dataframe
from ebbwatch.operators import gain
from ebbwatch.operators.ranking import SCORE_DESCENDING, SLICE_ROWS, Ranking, Slicer
from tests.builders import peak_of

SCHEMA = "shape string, numero_de_cliente bigint, predicted double, hit int"


def make_curves() -> dict[str, list[tuple[int, float, int]]]:
    rng = random.Random(1)

    def make_curve(size, generate_score, hit_probability):
        scores = [generate_score() for _ in range(size)]
        customers = rng.sample(range(-(10**6), 10**6), size)
        hits = (int(rng.random() < hit_probability(score)) for score in scores)
        return list(zip(customers, scores, hits, strict=True))

    return {
        "smooth": make_curve(3000, rng.random, lambda score: score**8 / 3),
        "coarse": make_curve(
            3000, lambda: round(rng.random() ** 4, 1), lambda score: score / 4
        ),
        "flat": make_curve(3000, rng.random, lambda _: 0.025),
        "all tied": make_curve(4000, lambda: rng.choice([0.0, -0.0]), lambda _: 0.025),
        "no hits": make_curve(200, rng.random, lambda _: 0),
        "only hits": make_curve(200, rng.random, lambda _: 1),
        "one row": [(5, 0.5, 0)],
        "equal peaks": [(n, 1 - n / 200, int(n % 40 == 0)) for n in range(200)],
        "huge ids": [(2**62 + n, 0.0, int(n % 7 == 0)) for n in range(50)],
    }


CURVES = make_curves()


def sort_curve_by_score(shape):
    return sorted(CURVES[shape], key=lambda row: (-row[1], row[0]))


def group_by_shape(df):
    grouped = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.posicion):
        grouped[row.shape].append(row)
    return grouped


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(shape, *row) for shape, curve in CURVES.items() for row in curve]
    return execution.checkpoint(
        create_small_dataframe(spark, rows, SCHEMA).repartition(5)
    )


def test_positions_and_running_totals(scored):
    ranked = group_by_shape(Ranking.of(scored, ["shape"], running="hit").all_rows())
    for shape in CURVES:
        expected, rows = sort_curve_by_score(shape), ranked[shape]
        assert [row.numero_de_cliente for row in rows] == [row[0] for row in expected]
        assert [row.posicion for row in rows] == list(range(len(expected)))
        assert [row.running_total for row in rows] == list(
            accumulate(row[2] for row in expected)
        )
        assert {row.group_rows for row in rows} == {len(expected)}


def test_tied_scores_do_not_skew_slices(scored):
    max_slice_rows = (
        Ranking.of(scored, ["shape"]).slices().agg(F.max(SLICE_ROWS)).first()[0]
    )
    assert max_slice_rows < scored.count() / 25


def test_tied_rows_share_a_position_across_slices(scored):
    for shape, rows in group_by_shape(
        Ranking.of(scored, ["shape"]).tied_positions()
    ).items():
        scores = [row[1] for row in sort_curve_by_score(shape)]
        first_positions = {score: scores.index(score) for score in set(scores)}
        assert [row.posicion for row in rows] == [
            first_positions[score] for score in scores
        ]


@pytest.mark.parametrize("broadcast_limit", [execution.BROADCAST_VALUE_LIMIT, 0])
def test_selected_positions_with_and_without_broadcast(
    scored, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(execution, "BROADCAST_VALUE_LIMIT", broadcast_limit)
    ranking = Ranking.of(scored, ["shape"])
    top_rows = group_by_shape(ranking.head(150))
    last_rows = group_by_shape(ranking.at(F.array(F.col("group_rows") - 1, F.lit(-1))))
    for shape in CURVES:
        customers = [row[0] for row in sort_curve_by_score(shape)]
        assert [row.numero_de_cliente for row in top_rows[shape]] == customers[:150]
        assert [row.numero_de_cliente for row in last_rows[shape]] == customers[-1:]


@pytest.mark.parametrize(
    ("reach", "slicer"),
    [(500, None), (30, None), (1, None), (30, Slicer(SCORE_DESCENDING, cuts=[-0.7]))],
)
def test_gain_statistics_match_full_curve(scored, reach, slicer):
    statistics_df = gain.compute_gain_statistics(
        scored, ["shape"], gain.Payoff(plateau_reach=reach), slicer
    )
    actual = {row.shape: row.asDict() for row in statistics_df.collect()}
    assert actual == {
        name: {"shape": name, **peak_of(rows, reach)} for name, rows in CURVES.items()
    }


def test_empty_input_returns_no_statistics(scored):
    assert gain.compute_gain_statistics(scored.filter("hit = 2"), ["shape"]).isEmpty()


@pytest.mark.parametrize("resolution", [1000, 20])
def test_approximate_thresholds_stay_within_gain_error_bound(scored, resolution):
    actual = gain.approximate_best_thresholds(scored, ["shape"], resolution).collect()
    assert {row.shape for row in actual} == set(CURVES)
    for row in actual:
        gain_by_score, contacts_by_score = {}, {}
        gains = accumulate(
            780_000 if hit else -20_000 for _, _, hit in sort_curve_by_score(row.shape)
        )
        for contacts, (customer, total) in enumerate(
            zip(sort_curve_by_score(row.shape), gains), 1
        ):
            gain_by_score[customer[1]], contacts_by_score[customer[1]] = total, contacts
        assert row.n_clientes == len(CURVES[row.shape])
        assert (row.ganancia, row.contactos) == (
            gain_by_score[row.umbral],
            contacts_by_score[row.umbral],
        )
        assert max(gain_by_score.values()) - row.ganancia <= 20_000 * ceil(
            row.n_clientes / resolution
        )


def test_random_short_curves_with_arbitrary_slice_boundaries(spark):
    """Use many curves so that peaks fall on both sides of every slice boundary."""
    rng = random.Random(2)
    curves = {
        str(curve_id): [
            (customer, rng.randrange(12) / 12, int(rng.random() < 0.03))
            for customer in range(rng.randrange(1, 150))
        ]
        for curve_id in range(400)
    }
    rows = [(shape, *row) for shape, curve in curves.items() for row in curve]
    slicer = Slicer(
        SCORE_DESCENDING, [-0.8, -0.5, -0.45, -0.25], [-0.5, -0.25], [10.0, 11.0, 70.0]
    )
    payoff = gain.Payoff(plateau_reach=9)
    actual_df = gain.compute_gain_statistics(
        create_small_dataframe(spark, rows, SCHEMA), ["shape"], payoff, slicer
    )
    assert {row.shape: row.asDict() for row in actual_df.collect()} == {
        shape: {"shape": shape, **peak_of(curve, 9)} for shape, curve in curves.items()
    }
