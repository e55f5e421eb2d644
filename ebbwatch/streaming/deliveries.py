"""Streaming upsert of snapshots from CSV deliveries, handling late data and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.execution import checkpoint
from ebbwatch.schema import KEYS, MONTH
from ebbwatch.sources import deliveries
from ebbwatch.sources.deliveries import FILE, LINE_NUMBER, RECEIVED_AT, TEXT
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.store import OutputStore
from ebbwatch.sources.tables import DELIVERY_LINES
from ebbwatch.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_foreach_batch,
    upsert_batch,
    read_table_stream,
)

VERSION_COUNT = "versiones"

_LINE_SCHEMA = (
    f"{FILE} string, {LINE_NUMBER} bigint, {RECEIVED_AT} timestamp, {TEXT} string"
)


def stream_extract_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest valid record for each customer-month and quarantine invalid lines.

    The latest record is determined by arrival time, then file name, then line number.
    """
    store = OutputStore.open(spark, output_dir, "current_snapshots")
    snapshots = KeyedTable(store, "current_snapshots", KEYS, partitioned_by=MONTH)
    quarantine = KeyedTable(
        store, "stream_quarantine", (FILE, LINE_NUMBER), partitioned_by=FILE
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpoint(deliveries.validate_lines(batch_df))
        if not quarantine.has_batch(batch_id):
            quarantine.upsert(deliveries.get_rejected_lines(validated_df), batch_id)
        updates_df = deliveries.get_valid_rows(validated_df).withColumn(
            VERSION_COUNT, F.lit(1).cast("long")
        )
        upsert_batch(snapshots, batch_id, updates_df, _get_latest_records)

    lines = read_table_stream(spark, data_dir, DELIVERY_LINES, _LINE_SCHEMA, trigger)
    run_foreach_batch(lines, snapshots, process_batch, trigger)
    return snapshots.read().select(
        *KEYS, FILE, LINE_NUMBER, "mrentabilidad", "mcuentas_saldo", VERSION_COUNT
    )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    record = F.expr(f"struct(* EXCEPT ({', '.join([*KEYS, VERSION_COUNT])}))")
    latest_record = F.max_by("cells", F.struct(RECEIVED_AT, FILE, LINE_NUMBER))
    return (
        rows.withColumn("cells", record)
        .groupBy(*KEYS)
        .agg(latest_record.alias("cells"), F.sum(VERSION_COUNT).alias(VERSION_COUNT))
        .select(*KEYS, "cells.*", VERSION_COUNT)
    )
