"""Tests for writing wide rows directly from Arrow batches to Parquet files."""

import pytest

from ebbwatch.operators import history_batches
from ebbwatch.operators.history import build_history_features, with_history
from ebbwatch.sources import files, parquet_batches


@pytest.mark.parametrize(
    ("size", "is_mounted", "file_count"), [(12, True, 3), (0, True, 1), (12, False, 1)]
)
def test_batches_round_trip_via_parquet(
    spark, store, monkeypatch, size, is_mounted, file_count
):
    monkeypatch.setattr("ebbwatch.execution.parallelism", lambda _: 1)
    monkeypatch.setattr(history_batches, "_CELLS_PER_BATCH", 8)
    monkeypatch.setattr(parquet_batches, "_CELLS_PER_FILE", 1)
    if not is_mounted:
        monkeypatch.setattr(files, "mounted_path", lambda _: None)
    key_exprs = "id div 6 as numero_de_cliente", "int(202101 + id % 6) as foto_mes"
    df = spark.range(size).selectExpr(
        *key_exprs, "nullif(id, 3) as x", "string(id) as text"
    )
    wide_df = with_history(
        df, build_history_features(["x", "text"], [1]), max_window_expressions=0
    )

    store.write_table("wide", wide_df, made_from="rows")

    stored_df = spark.read.parquet(store.latest("wide").path)
    assert stored_df.dtypes == wide_df.dtypes and store.is_current("wide", "rows")
    assert sorted(store.read("wide").collect()) == sorted(wide_df.collect())
    assert len(stored_df.inputFiles()) == file_count
