"""Incremental computation and revision of churn labels as snapshots arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.execution import checkpoint
from ebbwatch.operators.labels import label_keys, get_last_month
from ebbwatch.schema import CUSTOMER, KEYS, LABEL, SNAPSHOT_SCHEMA
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.store import OutputStore
from ebbwatch.sources.tables import SNAPSHOTS
from ebbwatch.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_foreach_batch,
    read_matching_rows,
    read_table_stream,
)


def stream_label_maturation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain labels that match a full recomputation over all snapshots received so far."""
    store = OutputStore.open(spark, output_dir, "current_labels")
    labels = KeyedTable(store, "current_labels", KEYS, partitioned_by=CUSTOMER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not labels.has_batch(batch_id):
            latest_month = max(
                get_last_month(batch_df) or 0, _get_latest_stored_month(labels)
            )
            labels.upsert(
                _compute_label_updates(labels, batch_df, latest_month),
                batch_id,
                newest_month=latest_month,
            )

    snapshots = read_table_stream(spark, data_dir, SNAPSHOTS, SNAPSHOT_SCHEMA, trigger)
    run_foreach_batch(snapshots.select(*KEYS), labels, process_batch, trigger)
    return labels.read()


def _get_latest_stored_month(labels: KeyedTable) -> int:
    return labels.noted("newest_month") if labels.exists() else 0


def _compute_label_updates(
    labels: KeyedTable, incoming_keys: DataFrame, latest_month: int
) -> DataFrame:
    """Return the labels added or changed by the incoming customer-months.

    Relabels the customers in the batch and, if the latest month has advanced, those with null labels.
    """
    if not labels.exists():
        return label_keys(incoming_keys, last_month=latest_month)
    affected_keys = incoming_keys
    if latest_month > _get_latest_stored_month(labels):
        affected_keys = incoming_keys.unionByName(
            labels.read().filter(F.col(LABEL).isNull()).select(*KEYS)
        )
    existing_labels = checkpoint(
        read_matching_rows(labels, affected_keys, [CUSTOMER]).select(*KEYS, LABEL)
    )
    history_keys = incoming_keys.unionByName(existing_labels.select(*KEYS))
    return label_keys(history_keys, last_month=latest_month).subtract(existing_labels)
