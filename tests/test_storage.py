"""Tests that stored outputs survive failed writes and round-trip without changes."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ebbwatch.execution import create_small_dataframe
from ebbwatch.session import get_checkpoint_dir
from ebbwatch.sources.store import OutputStore


def test_failed_write_preserves_previous_table_version(spark, store):
    store.write_table("numbers", spark.range(3))
    error_expr = F.raise_error("stopped on purpose").cast("long")
    failing_df = store.read("numbers").withColumn("id", error_expr)
    with pytest.raises(PySparkException, match="stopped on purpose"):
        store.write_table("numbers", failing_df)
    assert store.read("numbers").count() == 3

    store.write_table("numbers", store.read("numbers").filter("id > 0"))
    assert store.read("numbers").count() == 2


def test_csv_round_trip_preserves_edge_case_strings_and_numbers(spark, store):
    texts = [
        None,
        "",
        " ",
        " a, b ",
        'say "hi"',
        "back\\slash",
        "año",
        "two\nlines",
        "cr\r",
        "#",
    ]
    rows = [(index, text, 0.1 * index + 1e-300) for index, text in enumerate(texts)]
    store.write_csv(
        "texts",
        create_small_dataframe(spark, rows, "id int, text string, number double"),
    )
    assert sorted(store.read("texts").collect()) == rows


def test_empty_partitioned_table_preserves_schema(spark, store):
    empty_df = create_small_dataframe(spark, [], "month int, text string")
    store.write_table("empty", empty_df, partition_by=["month"])
    assert store.read("empty").dtypes == empty_df.dtypes


@pytest.fixture
def many_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_default_output_paths_are_unique_and_under_checkpoint_dir(spark):
    first_root, second_root = (
        OutputStore.open(spark, None, "job").root for _ in range(2)
    )
    assert (
        spark.conf.get("spark.checkpoint.dir") in first_root
        and first_root != second_root
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
