"""Test that the sort partition count for wide history features scales with input size."""

from ebbwatch import execution
from ebbwatch.operators.history import build_history_features, with_history


def test_sort_partition_count_scales_with_input_size(spark, store, monkeypatch):
    columns = "id as numero_de_cliente", "202101 as foto_mes", "id as x"
    store.write_table("rows", spark.range(100).selectExpr(*columns))
    df = store.read("rows")
    monkeypatch.setattr(
        execution, "SORTED_FILE_BYTES", execution.get_input_bytes(df) // 20
    )
    history_df = with_history(
        df, build_history_features(["x"], [1]), max_window_expressions=0
    )
    assert history_df.rdd.getNumPartitions() == 20
