"""Helpers for streaming an input table and applying its micro-batches exactly once."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbwatch.execution import broadcast_if_small
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.tables import table_path


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum files per micro-batch, which bounds the work lost on interruption.
        poll_every: Processing-time interval, such as ``'10 minutes'``. If set, the job runs until
            its query is stopped. Otherwise, it ends after processing all available files.
    """

    files_per_batch: int = 1000
    poll_every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType | str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Read an input table's Parquet files as a stream."""
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", table_path(data_dir, table_name))
    # File streams need a directory or a glob. This glob matches the table as a file or a directory.
    glob_pattern = f"{escaped_path[:-1]}[{escaped_path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    return reader.parquet(glob_pattern)


def run_foreach_batch(
    stream_df: DataFrame,
    table: KeyedTable,
    apply_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
) -> None:
    """Run ``apply_batch`` on the table's unprocessed input. A restart may replay the last batch."""
    trigger_options = (
        {"processingTime": trigger_config.poll_every}
        if trigger_config.poll_every
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{table.store.root}/progress/{table.name}")
        .trigger(**trigger_options)
        .start()
    )
    query.awaitTermination()


def read_matching_rows(
    table: KeyedTable, batch_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the table rows that match any row of the batch on ``join_keys``."""
    batch_keys_df = broadcast_if_small(batch_df.select(*join_keys).distinct())
    return table.read_near(batch_keys_df).join(batch_keys_df, join_keys, "left_semi")


def upsert_batch(
    table: KeyedTable,
    batch_id: int,
    batch_df: DataFrame,
    merge_rows: Callable[[DataFrame], DataFrame],
    to_batch_schema: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge the batch with existing rows for the same keys using ``merge_rows``, then upsert.

    ``to_batch_schema`` converts stored rows back to the batch schema. Replayed batches are skipped.
    """
    if table.has_batch(batch_id):
        return
    if table.exists():
        existing_df = to_batch_schema(
            read_matching_rows(table, batch_df, list(table.keys))
        )
        batch_df = batch_df.unionByName(existing_df.select(batch_df.columns))
    table.upsert(merge_rows(batch_df), batch_id)
