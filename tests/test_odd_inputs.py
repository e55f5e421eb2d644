"""Test edge-case inputs and restarts that could silently produce incorrect results."""

import random

import pytest
from pyspark.sql import functions as F

from ebbwatch import execution
from ebbwatch.execution import create_small_dataframe
from ebbwatch.operators import gain, row_features
from ebbwatch.operators.banking_packs import ALL_PACKS
from ebbwatch.operators.columns import get_source_columns
from ebbwatch.operators.packs import run_packs
from ebbwatch.operators.ranking import Ranking
from ebbwatch.schema import SNAPSHOT_SCHEMA
from ebbwatch.sources.tables import read_extract, read_snapshots
from tests.builders import SNAPSHOT_ARROW_SCHEMA, peak_of, write_rows

SCORE_SCHEMA = "model int, numero_de_cliente long, predicted double, hit int"


@pytest.fixture
def one_customer(tmp_path):
    rows = [{"numero_de_cliente": 1, "foto_mes": month} for month in (202101, 202102)]
    write_rows(tmp_path / "customer_months.parquet", rows, SNAPSHOT_ARROW_SCHEMA)
    return str(tmp_path)


def test_csv_extract_columns_are_resolved_by_header(spark, tmp_path):
    def round_trip_csv(subdir, header):
        values = {"mrentabilidad": "1.5", "mcuentas_saldo": "9"}
        lines = [header, [values.get(name, "") for name in header]]
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "customer_months.csv").write_text(
            "\n".join(map(",".join, lines))
        )
        return read_extract(spark, str(tmp_path / subdir))

    row = round_trip_csv("reversed", SNAPSHOT_SCHEMA.names[::-1]).first()
    assert (row.mrentabilidad, row.mcuentas_saldo) == (1.5, 9)
    with pytest.raises(ValueError, match="surprise, visa_mpagominimo"):
        round_trip_csv("unknown", [*SNAPSHOT_SCHEMA.names[:-1], "surprise"])


def test_source_and_derived_columns_are_distinguishable_after_write(
    spark, store, one_customer
):
    enriched_df, _ = run_packs(
        row_features.with_basics(read_extract(spark, one_customer)), ALL_PACKS
    )
    store.write_table("enriched", enriched_df)
    assert (
        get_source_columns(spark.read.parquet(store.latest("enriched").path))
        == SNAPSHOT_SCHEMA.names
    )
    assert len(row_features.product_groups(store.read("enriched"))["digitales"]) == 4


def test_slices_over_broadcast_limit_still_filter_before_shuffle(spark, monkeypatch):
    scored_df = create_small_dataframe(
        spark, ((n % 2, n, n / 999, 0) for n in range(1000)), SCORE_SCHEMA
    )
    monkeypatch.setattr(execution, "BROADCAST_VALUE_LIMIT", 6)
    top_df = Ranking.of(scored_df, ["model"]).head(100)
    plan = top_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert top_df.select(F.count("*"), F.min("numero_de_cliente")).first() == (200, 800)


def test_gain_error_bound_holds_for_tightly_clustered_scores(spark):
    rng = random.Random(1)
    rows = [(0, n, 0.5 + n * 1e-9, int(rng.random() < n / 60_000)) for n in range(3000)]
    (actual,) = gain.approximate_best_thresholds(
        create_small_dataframe(spark, rows, SCORE_SCHEMA), ["model"]
    ).collect()
    assert (
        peak_of(row[1:] for row in rows)["ganancia_max"] - actual.ganancia <= 3 * 20_000
    )
    assert actual.contactos == sum(score >= actual.umbral for _, _, score, _ in rows)
