"""Test that snapshots are labelled and filtered before the shuffle, even if many are kept."""

import pytest
from pyspark.sql import functions as F

from ebbwatch import execution
from ebbwatch.operators.labels import is_churner, get_labelled_snapshots, with_label


@pytest.mark.parametrize(
    ("broadcast_limit", "is_shuffled_whole"), [(12, False), (3, True)]
)
def test_labelling_avoids_sort_merge_join_when_churners_fit_broadcast_limit(
    spark, monkeypatch, capsys, broadcast_limit, is_shuffled_whole
):
    key_exprs = (
        "nullif(id div 6, 0) as numero_de_cliente",
        "int(202101 + id % 6) as foto_mes",
    )
    df = spark.range(117).selectExpr(*key_exprs, "id")
    months = [202101, 202102, 202103]
    row_filter = is_churner() | (F.hash("numero_de_cliente") % 4 != 0)
    expected = (
        with_label(df.dropna())
        .filter(F.col("foto_mes").isin(months) & row_filter)
        .collect()
    )
    monkeypatch.setattr(execution, "BROADCAST_VALUE_LIMIT", broadcast_limit)

    actual_df = get_labelled_snapshots(df.union(df), months, row_filter)

    actual_df.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == is_shuffled_whole
    assert sorted(actual_df.collect()) == sorted(expected)
