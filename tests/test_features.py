"""Test history, percentiles, cleaning, packs and stored feature tables on synthetic rows."""

import logging
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbwatch.execution import create_small_dataframe
from ebbwatch.operators import (
    banking_packs,
    cleaning,
    history,
    history_batches,
    row_features,
)
from ebbwatch.operators.columns import DropRule
from ebbwatch.operators.packs import Pack, compute_pack_features, run_packs
from ebbwatch.operators.percentiles import ColumnSlicer, with_percentile_bins
from ebbwatch.plans.features import (
    broken_month_repair,
    lags_deltas,
    product_group_counts,
)
from ebbwatch.plans.packs import abandonment_signals
from ebbwatch.schema import CUSTOMER, MONTH
from tests.builders import MONTHS
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def panel(spark):
    """Build histories of 1 to 30 rows with gaps, nulls, ties, stale tenures and malformed text."""
    rng = random.Random(5)
    rows = [
        (
            customer,
            month,
            rng.choice([None, 7, 7, index]),
            rng.choice([None, 0.0, 0.0, 0.1, rng.gauss(0, 1e6)]),
            rng.choice([None, 1, 2]),
            rng.choice([None, "", " 4 ", "1,5", "NaN", "2e1"]),
        )
        for customer in range(1, 31)
        for index, month in enumerate(sorted(rng.sample(MONTHS, customer)))
    ]
    base_schema = "numero_de_cliente long, foto_mes int, cliente_antiguedad int"
    return create_small_dataframe(
        spark, rows, f"{base_schema}, mcaja double, ccaja int, ctexto string"
    )


def test_batched_history_matches_window_expressions(panel, monkeypatch):
    offsets = history.STANDARD_LAGS
    statistics = history.ROLLING_STATISTICS
    features = history.build_history_features(
        ["mcaja", "ccaja", "ctexto"], offsets, offsets, statistics
    )
    # Use five-row batches so that most lookback windows span several batches.
    monkeypatch.setattr(history_batches, "_CELLS_PER_BATCH", 5 * len(features))
    for row_filter in (None, F.col("ccaja") == 1):
        batched_df = history.with_history(
            panel, features, row_filter, max_window_expressions=0
        )
        windowed_df = history.with_history(panel, features, row_filter, len(features))
        assert batched_df.columns == windowed_df.columns
        assert_same_rows(batched_df.toArrow(), windowed_df.toArrow())


def test_history_rejects_negative_lags():
    with pytest.raises(ValueError, match="one row back"):
        history.build_history_features(["mcaja"], lags=[-1])


@pytest.mark.parametrize("bins", [3, 20])
def test_percentile_bins_match_ntile(panel, bins):
    expected_df = panel.withColumns(
        {
            f"{name}_percentil": F.ntile(bins).over(
                Window.partitionBy(MONTH).orderBy(F.asc_nulls_last(name), CUSTOMER)
            )
            for name in ("mcaja", "ccaja")
        }
    )
    actual_df = with_percentile_bins(panel, ["mcaja", "ccaja"], bins)
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_low_cardinality_column_does_not_skew_slices(spark):
    amounts = [F.hash("id", F.lit(column)).cast("double") for column in range(30)]
    df = spark.range(20_000).select(
        F.col("id").alias(CUSTOMER),
        F.array(F.col("id") % 2 + 3.0, *amounts).alias("values"),
    )
    cells_df = ColumnSlicer.fit(df, 31, at_least=50).assign(df)
    assert (
        cells_df.groupBy("column_index", "slice").count().agg(F.max("count")).first()[0]
        < 1500
    )


def test_text_coercion_parses_finite_decimals_and_defaults_to_zero(spark):
    valid_cases = {" 3,5 ": 3.5, "\t-.5e1\n": -5.0, "+2.": 2.0, "\u00a07": 7.0}
    invalid_inputs = [
        None,
        "",
        "1.003,0",
        "s/d",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1 2",
        "٣",
    ]
    rows = [(text, text) for text in [*valid_cases, *invalid_inputs]]
    df = create_small_dataframe(spark, rows, "text string, x string")
    actual_df = cleaning.coerce_text_numbers(df, ["x", "absent"])
    assert dict(actual_df.collect()) == valid_cases | dict.fromkeys(invalid_inputs, 0.0)


def test_skips_existing_corrected_and_per_age_columns(panel):
    df = panel.withColumns({"mcaja_corregida": F.lit(1.0), "cliente_edad": F.lit(2)})
    assert cleaning.impute_faulty_months(df, {"mcaja": [202001]}) is df
    first_pass_df = row_features.with_per_age(df, ["mcaja", "cliente_edad", "unknown"])
    second_pass_df = row_features.with_per_age(
        first_pass_df, ["mcaja", "mcaja_sobre_edad"]
    )
    assert second_pass_df.columns == [*df.columns, "mcaja_sobre_edad"]


@pytest.mark.parametrize(
    ("keep", "column"),
    [("corrected", "ctrx_quarter_corregida"), ("originals", "ctrx_quarter")],
)
def test_repaired_table_keeps_original_or_corrected_columns(
    spark, store, sample_data, keep, column
):
    broken_month_repair(spark, str(sample_data / "sf0.001"), store.root, keep)
    names = store.read("repaired").columns
    assert len(names) == 154 and [name for name in names if "ctrx_quarter" in name] == [
        column
    ]


@pytest.mark.parametrize(
    "job", [lags_deltas, abandonment_signals, product_group_counts]
)
def test_feature_job_prunes_columns_and_shuffles_once(spark, bank, capsys, job):
    job(spark, bank.path).explain("formatted")
    plan = capsys.readouterr().out
    assert "mactivos_margen" not in plan and "Python" not in plan
    assert plan.count("hashpartitioning(") == 1
    assert "partial_collect_set" in plan or "row_number(), 1, Partial" in plan


def test_failed_or_skipped_packs_do_not_block_independent_packs(panel):
    base = Pack(
        "base", lambda inputs: {"twice": inputs.total("ccaja") * 2, "MCAJA": F.lit(0)}
    )
    dependent = Pack(
        "dependent", lambda inputs: {"more": inputs.column("twice") + 1}, (base,)
    )
    missing_input = Pack("lacking", lambda inputs: {"never": inputs.column("absent")})
    failing = Pack("broken", lambda inputs: {"bad": F.explode(inputs.column("ccaja"))})
    upstream_failed = Pack(
        "stranded", lambda inputs: {"worse": inputs.column("bad")}, (failing,)
    )

    actual_df, outcomes = run_packs(panel, [dependent, missing_input, upstream_failed])

    assert actual_df.columns == [*panel.columns, "twice", "more"]
    assert {outcome.pack: outcome.status for outcome in outcomes} == {
        "base": "added",
        "dependent": "added",
        "lacking": "skipped",
        "broken": "failed",
        "stranded": "skipped",
    }
    assert [outcome.status for outcome in run_packs(actual_df, [dependent])[1]] == [
        "present"
    ] * 2
    with pytest.raises(ValueError, match="lacks absent"):
        compute_pack_features(panel, missing_input)


def test_pack_parameters_are_validated_and_sanitized(panel):
    with pytest.raises(ValueError, match="two rows"):
        banking_packs.volatility_pack(["mcaja"], rows=1)
    event_pack = banking_packs.event_pack({"Rate-cut (35%) day!": 202001})
    assert (
        compute_pack_features(panel, event_pack).columns[-1]
        == "fe_dummy_Rate_cut_35_day"
    )


def test_drop_rules(caplog):
    names = ["a", "a_lag_1", "a_percentil_lag_1", "ab", "b", "b_max"]
    assert DropRule(parts=["a_"]).kept(names) == ["a", "ab", "b", "b_max"]
    assert DropRule(replaced_by=["_percentil"]).kept(names) == ["a", *names[2:]]
    with caplog.at_level(logging.WARNING):
        assert (
            DropRule(variables=["a", "b"], suffixes=["_max"]).kept(names) == names[:-1]
        )
    assert "a_max" in caplog.text


def count_versions(store, name):
    return len(list(store.versions(name)))
