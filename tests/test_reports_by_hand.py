"""Test audits and reports on small inputs against hand-computed results."""

from collections import Counter

import pyarrow.parquet as pq

from ebbwatch.plans.importance import canary_positions
from ebbwatch.plans.samples import training_plan_counts
from tests.builders import SNAPSHOT_ARROW_SCHEMA, write_rows

MONTHS_BY_CUSTOMER = {
    1: [202105, 202106, 202107, 202108, 202109],
    2: [202012, 202101, 202101, 202105, 202106],
    3: [202107, 202108],
}


def write_snapshots(folder):
    rows = [
        {"numero_de_cliente": customer, "foto_mes": month}
        for customer, months in MONTHS_BY_CUSTOMER.items()
        for month in months
    ]
    write_rows(folder / "customer_months.parquet", rows, SNAPSHOT_ARROW_SCHEMA)


def write_with_sample_schema(folder, sample_data, table_name, columns, rows):
    schema = pq.read_schema(sample_data / "sf0.001" / f"{table_name}.parquet")
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    write_rows(folder / f"{table_name}.parquet", records, schema)


def assert_rows(actual_df, columns, expected):
    assert Counter(map(tuple, actual_df.select(columns.split()).collect())) == Counter(
        expected
    )


def test_training_plan_counts_deduplicate_months_and_flag_leakage(
    spark, tmp_path, sample_data
):
    write_snapshots(tmp_path)
    plans = [
        ("safe", 202109, [202105, 202105, 202106, 201901], 1, 0.1),
        ("strict", 202109, [202105, 202106], 2, 0.1),
        ("leaky", 202109, [202107, 202108], 1, 0.1),
        ("empty", 202101, [202011], 2, 0.1),
    ]
    columns = "nombre mes_objetivo meses_train binaria subsampleo"
    write_with_sample_schema(tmp_path, sample_data, "training_plans", columns, plans)
    expected = [
        ("safe", 3, 1, 4, 0, 2, False),
        ("strict", 2, 0, 4, 0, 1, False),
        ("leaky", 2, 0, 3, 1, 2, True),
        ("empty", 1, 1, 0, 0, 0, False),
    ]
    columns = "nombre n_meses meses_sin_datos n_filas n_sin_clase n_positivos fuga"
    assert_rows(training_plan_counts(spark, str(tmp_path)), columns, expected)


def test_canaries_are_ranked_among_features_common_to_all_seeds(
    spark, tmp_path, sample_data
):
    importances_by_feature = {
        "Zeta": (2, 3),
        "canarito_1": (4, 1),
        "saldo": (5, 0),
        "canarito_2": (0, 0),
    }
    rows = [
        ("a", seed, feature, importance)
        for feature, importances in importances_by_feature.items()
        for seed, importance in enumerate(importances)
    ]
    rows += [("a", 0, "saldo", 5), ("a", 0, "one_seed_only", 99), ("b", 0, "saldo", 1)]
    columns = "experimento semilla feature importance"
    write_with_sample_schema(
        tmp_path, sample_data, "feature_importances", columns, rows
    )
    expected = [("a", "canarito_1", 5, 1, 1, 1), ("a", "canarito_2", 0, 3, 2, 0)]
    columns = "experimento feature importance posicion reales_antes reales_despues"
    assert_rows(canary_positions(spark, str(tmp_path)), columns, expected)
