"""Test error bounds of approximate statistics and edge cases of exact statistics."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from ebbwatch.operators import cells, distributions
from ebbwatch.operators.correlation import pairwise_correlations
from tests.builders import write_rows


@pytest.fixture(scope="module")
def extract(tmp_path_factory):
    """Write a large and a tiny month; return the path and non-null values by month and column."""
    rng = random.Random(2)
    rows = [
        {
            "numero_de_cliente": customer,
            "foto_mes": np.int32(month),
            "mspread": rng.lognormvariate(0, 3),
            "mzero": rng.choice([0.0, -0.0, None]),
            "msparse": rng.choice([None, 0.0, 0.0, rng.random()]) if size > 3 else None,
            "text": rng.choice(["a", "A", "a ", "", None]),
        }
        for month, size in ((202101, 30_000), (202102, 3))
        for customer in range(size)
    ]
    data_dir = tmp_path_factory.mktemp("extract")
    for part, part_rows in enumerate([rows[::2], rows[1::2] + rows[:1] * 10_000]):
        write_rows(data_dir / f"customer_months.parquet/{part}.parquet", part_rows)
    values = defaultdict(list)
    for row in rows:
        for name, value in row.items():
            values[row["foto_mes"], name] += [] if value is None else [value]
    return str(data_dir), values


@pytest.fixture(params=[1, 128])
def merge_levels(request, monkeypatch):
    monkeypatch.setattr(cells, "_TASKS_PER_SKETCH", request.param)


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_correlations_with_large_offsets_and_pairwise_constants(spark, small_batches):
    noise = np.random.default_rng(4).normal(size=(3, 600))
    is_even = np.arange(600) % 2 == 0
    pandas_df = pd.DataFrame(
        {
            "plain": noise[0],
            "far": 1e6 + noise[0] + noise[1],
            "half": np.where(is_even, noise[2] - noise[0], np.nan),
            "still_beside_half": np.where(is_even, 0.1, noise[1]),
            "calm_beside_half": np.where(is_even, noise[2], 1e9),
            "single": np.where(np.arange(600) == 0, 1.0, np.nan),
            "empty": np.nan,
        }
    )
    df = spark.createDataFrame(pandas_df).replace(float("nan"), None).repartition(3)
    actual = pairwise_correlations(df, list(pandas_df)).collect()
    assert len(actual) == 21
    for row in actual:
        pair = pandas_df[[row.columna_a, row.columna_b]].dropna()
        assert row.columna_a < row.columna_b and row.n == len(pair)
        if pair.nunique().min() < 2:
            assert row.correlacion is None
        else:
            assert row.correlacion == pytest.approx(np.corrcoef(pair.T)[0, 1], abs=1e-9)


def test_distributions_handle_constant_series_and_omit_all_null_series(spark):
    customers_df = spark.range(5).toDF("numero_de_cliente")
    series_df = distributions.stack_series(
        customers_df, {"same": F.lit(3), "none": F.lit(None)}
    )
    assert sorted(
        distributions.compute_histogram(series_df, ["serie"], "value", 2).collect()
    ) == [
        ("same", 0, 2.5, 3.0, 0),
        ("same", 1, 3.0, 3.5, 5),
    ]
    assert distributions.compute_box_plot_statistics(series_df).collect() == [
        ("same", 5, *[3.0] * 7, 0)
    ]
