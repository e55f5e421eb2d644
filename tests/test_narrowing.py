"""Test that prefiltering limits the shuffle to snapshots the selected rows depend on."""

import pytest

from ebbwatch.operators import cleaning
from ebbwatch.operators.history import get_keys_within_lookback

KEY_SCHEMA = "numero_de_cliente long, foto_mes int"


def test_lookback_counts_distinct_rows_across_gaps(spark):
    months = [201901, 201902, 202001, 202001, 202107, 202108]
    extract_df = spark.createDataFrame(
        [(n, month) for n in (1, 2) for month in months], KEY_SCHEMA
    )
    target_keys_df = spark.createDataFrame([(1, 202107), (2, 201901)], KEY_SCHEMA)
    actual = sorted(get_keys_within_lookback(extract_df, target_keys_df, 2).collect())
    assert actual == [(1, 201902), (1, 202001), (1, 202107), (2, 201901)]


@pytest.mark.parametrize(("limit", "sizes"), [(9, [2, 7]), (8, [2, 10]), (1, [10, 10])])
def test_months_over_broadcast_limit_are_not_filtered_by_key(
    spark, monkeypatch, limit, sizes
):
    df = spark.range(30).selectExpr(
        "id % 10 numero_de_cliente", "202101 + id div 10 foto_mes"
    )
    keys_df = df.filter(
        "numero_de_cliente < if(foto_mes = 202101, 2, 7) and foto_mes < 202103"
    )
    monkeypatch.setattr(cleaning, "BROADCAST_VALUE_LIMIT", limit)
    filtered_df = cleaning.prefilter_by_keys(df, keys_df)
    assert [
        n for _, n in sorted(filtered_df.groupBy("foto_mes").count().collect())
    ] == sizes
    assert set(keys_df.collect()) <= set(filtered_df.collect())
