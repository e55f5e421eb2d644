"""Tests that the partition count for sorting wide rows scales with input size."""

from ebbwatch import execution


def test_sort_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    spark.range(100).write.parquet(path := str(tmp_path / "rows"))
    df = spark.read.parquet(path)
    monkeypatch.setattr(
        execution, "SORTED_FILE_BYTES", execution.get_input_bytes(df) // 20
    )
    assert execution.repartition_for_sort(df, "id").rdd.getNumPartitions() == 20
