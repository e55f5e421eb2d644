"""Checkpoints that survive executor loss, size-checked broadcasts and concurrent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.session import parallelism, get_checkpoint_dir
from ebbwatch.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# About 32 MB at eight bytes per value.
BROADCAST_VALUE_LIMIT = 4_000_000
MAX_CONCURRENT_JOBS = 8
# In memory, rows take about ten times their size in Parquet files.
SORTED_FILE_BYTES = 24_000_000

_BATCH_STEPS: WeakKeyDictionary[DataFrame, tuple[DataFrame, Callable]] = (
    WeakKeyDictionary()
)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame in the shared checkpoint directory."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_without_stats(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and discard the optimiser's size estimate.

    A checkpoint inherits that estimate, and a self-join squares it. In a loop, its digit count
    doubles on every iteration, until planning takes longer than execution.
    """
    spark = rows.sparkSession
    jdf = checkpoint(rows)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def fits_broadcast(df: DataFrame, values_per_row: int | None = None) -> bool:
    """Count a materialised DataFrame and return whether it is small enough to broadcast.

    Pass ``values_per_row`` if the rows contain arrays.
    """
    return df.count() * (values_per_row or len(df.columns)) <= BROADCAST_VALUE_LIMIT


def with_join_hint(df: DataFrame, values_per_row: int | None = None) -> DataFrame:
    """Count a materialised DataFrame and hint a broadcast join if it is small, else sort-merge."""
    return df.hint("broadcast" if fits_broadcast(df, values_per_row) else "merge")


def broadcast_if_small(rows: DataFrame, values_per_row: int | None = None) -> DataFrame:
    """Checkpoint the DataFrame and apply ``with_join_hint``."""
    return with_join_hint(checkpoint(rows), values_per_row)


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition and checkpoint so that a step that multiplies rows has enough parallelism."""
    return checkpoint(rows.repartition(parallelism(rows.sparkSession), *keys))


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's input files, excluding checkpoints."""
    return sum(files.get_file_size(rows.sparkSession, uri) for uri in rows.inputFiles())


def repartition_for_sort(rows: DataFrame, *keys: str) -> DataFrame:
    """Shuffle wide rows into enough partitions to bound the data size per task."""
    num_partitions = max(
        parallelism(rows.sparkSession), get_input_bytes(rows) // SORTED_FILE_BYTES
    )
    return rows.repartition(num_partitions, *keys)


def map_batches(rows: DataFrame, step: Callable, schema: StructType) -> DataFrame:
    """Apply ``mapInArrow`` and register the step so that a store can write its batches directly.

    A recomputed partition must contain the same rows in the same order.
    """
    mapped_df = rows.mapInArrow(step, schema)
    _BATCH_STEPS[mapped_df] = rows, step
    return mapped_df


def get_batch_step(rows: DataFrame) -> tuple[DataFrame, Callable] | None:
    """Return the input and step if ``map_batches`` returned this DataFrame instance, else None."""
    return _BATCH_STEPS.get(rows)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilisation."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
