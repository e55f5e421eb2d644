"""Tests for source mixing: water-filling targets, sampling rates and rounding."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ebbwatch.execution import create_small_dataframe
from ebbwatch.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm import corpus

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {
    "B": 5,
    "a": 2,
    "a10": 1,
    "a2": 5,
    "hot": 2,
    "é": 1,
    "￿": 5,
    "😀": 2,
    None: 1,
}


def compute_expected_targets(sizes, weights):
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        total_weight = sum(weights[src] for src in sizes if src not in targets)
        shares = {
            src: remaining * weights[src] / total_weight
            for src in sizes
            if src not in targets
        }
        capped = {
            src: 2 * sizes[src]
            for src, share in shares.items()
            if share > 2 * sizes[src]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    sources = rng.choices(list(WEIGHTS), [1, 4, 3, 8, 9, 3, 8, 1, 3], k=1500)
    rows = [
        (
            doc_id,
            source,
            "w " * int(rng.lognormvariate(3, 1)) if source != "B" else None,
        )
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (7, "a", "twice over"),
        (7, "a", "twice over"),
        (None, "a", ""),
        (None, "é", "no id"),
    ]
    rows.append((5000, "hot", "long\n" * 3000))
    return corpus.with_clashing_columns(create_small_dataframe(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def mixed(docs):
    return mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))


@pytest.fixture(scope="module")
def by_source(mixed):
    groups = defaultdict(list)
    for row in mixed.collect():
        groups[row.source].append(row)
    return groups


def test_targets_are_allocated_by_weight_up_to_max_copies(by_source):
    sizes = {
        source: sum(len(corpus.split_words(row.text)) for row in rows)
        for source, rows in by_source.items()
    }
    targets = compute_expected_targets(sizes, WEIGHTS)
    assert sum(map(len, by_source.values())) == 1505
    for source, rows in by_source.items():
        assert corpus.preserves_colliding_columns(rows)
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(targets[source]) for row in rows)


def test_rates_use_one_exponential_tilt_per_source_and_meet_target(by_source):
    num_tilted_sources = 0
    for rows in by_source.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 1e-200 < row.rate < 2]
        assert all(tilt == pytest.approx(tilts[0]) for tilt in tilts)
        num_tilted_sources += bool(tilts)
    assert num_tilted_sources >= 3


def test_rounding_error_is_at_most_half_a_document(by_source):
    for rows in by_source.values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        assert all(row.taken == row.copies * row.size for row in rows)
        max_size = max((row.size for row in rows if 1e-3 < row.rate % 1), default=0)
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max_size / 2


def test_mixing_uses_no_python_udfs_and_is_independent_of_partitioning(
    spark, docs, mixed
):
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    weights = create_small_dataframe(
        spark, WEIGHTS.items(), "source string, weight long"
    )
    remixed = mix_sources(docs.repartition(7), weights)
    assert (
        remixed.select("doc_id", "copies")
        .exceptAll(mixed.select("doc_id", "copies"))
        .isEmpty()
    )


def test_unweighted_sources_get_zero_target_and_budget_is_capped_by_max_copies(spark):
    docs = create_small_dataframe(
        spark, [(1, "a", "x"), (2, "b", "y"), (3, "a", None)], SCHEMA
    )
    weights = create_small_dataframe(
        spark, [("a", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    mixed = mix_sources(
        docs, weights, budget=9, max_copies=3, size=10 * F.length("text")
    )
    assert sorted(mixed.select("doc_id", "target", "taken").collect()) == [
        (1, 30, 30),
        (2, 0, 0),
        (3, 30, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = create_small_dataframe(spark, [], SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).count() == 0
