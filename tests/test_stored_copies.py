"""Tests that deduplicating a large extract sorts only the duplicated rows."""

import pytest

from ebbwatch import execution
from ebbwatch.operators import cleaning
from ebbwatch.sources.tables import read_snapshots


@pytest.mark.parametrize(("broadcast_limit", "sorted_rows"), [(100, 15), (4, 110)])
def test_removes_duplicate_snapshots(
    spark, tmp_path, monkeypatch, broadcast_limit, sorted_rows
):
    input_dir = str(tmp_path / "100% of it")
    columns = (
        "id div 2 as numero_de_cliente",
        "202101 + id % 2 as foto_mes",
        "nullif(id, 3) as x",
    )
    unique_df = spark.range(100).selectExpr(*columns)
    duplicates_df = spark.range(5).selectExpr(*columns)
    unique_df.union(duplicates_df).union(duplicates_df).write.parquet(
        f"{input_dir}/customer_months.parquet"
    )
    original_deduplicate = cleaning.drop_copies
    input_counts = []

    def deduplicate_spy(snapshots):
        input_counts.append(snapshots.count())
        return original_deduplicate(snapshots)

    monkeypatch.setattr(cleaning, "drop_copies", deduplicate_spy)
    monkeypatch.setattr(cleaning, "LARGE_EXTRACT_BYTES", 1)
    monkeypatch.setattr(execution, "BROADCAST_VALUE_LIMIT", broadcast_limit)
    assert sorted(read_snapshots(spark, input_dir).collect()) == sorted(
        unique_df.collect()
    )
    assert input_counts == [sorted_rows]


@pytest.mark.parametrize(
    ("broadcast_limit", "task_rows", "sorts"),
    [(100, 20, 1), (4, 20, 1), (100, 1, 2), (4, 1, 2)],
)
def test_fully_duplicated_extract_is_sorted_in_bounded_partitions(
    spark, tmp_path, monkeypatch, capsys, broadcast_limit, task_rows, sorts
):
    path = f"{tmp_path}/customer_months.parquet"
    unique_df = spark.range(100).selectExpr(
        "id as numero_de_cliente", "202101 as foto_mes"
    )
    unique_df.union(unique_df).write.parquet(path)
    input_bytes = execution.get_input_bytes(spark.read.parquet(path))
    monkeypatch.setattr(cleaning, "LARGE_EXTRACT_BYTES", 1)
    monkeypatch.setattr(cleaning, "SORTED_COPIES", task_rows)
    monkeypatch.setattr(execution, "SORTED_FILE_BYTES", input_bytes // 10)
    monkeypatch.setattr(execution, "BROADCAST_VALUE_LIMIT", broadcast_limit)

    actual_df = read_snapshots(spark, str(tmp_path))

    actual_df.explain()
    assert capsys.readouterr().out.count("Sort [") == sorts
    assert sorted(actual_df.collect()) == unique_df.collect()
    assert sorts == 2 or max(actual_df.rdd.glom().map(len).collect()) <= 20
