"""Data quality alerts for monetary columns that are entirely null or zero in a month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.execution import checkpoint
from ebbwatch.functions.sql import array_of, quoted
from ebbwatch.operators.cells import (
    COLUMN_INDEX,
    VALUE,
    VALUES,
    lookup_column_name,
    explode_values,
)
from ebbwatch.operators.cleaning import drop_copies
from ebbwatch.operators.columns import get_monetary_columns
from ebbwatch.operators.profiling import COLUMN
from ebbwatch.schema import KEYS, MONTH, SNAPSHOT_SCHEMA
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.store import OutputStore
from ebbwatch.sources.tables import SNAPSHOTS
from ebbwatch.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_foreach_batch,
    upsert_batch,
    read_matching_rows,
    read_table_stream,
)

_METRIC_COLUMNS = ("n_clientes", "n_nulos", "n_ceros", "suma")


def stream_month_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the monthly null count, zero count and mean of each monetary column.

    ``alarma`` is true when all of a column's values for the month are null or zero.
    """
    store = OutputStore.open(spark, output_dir, "month_figures")
    metrics_table = KeyedTable(store, "month_figures", (MONTH, COLUMN))
    processed_keys = KeyedTable(store, "counted_snapshots", KEYS, partitioned_by=MONTH)
    snapshots = read_table_stream(spark, data_dir, SNAPSHOTS, SNAPSHOT_SCHEMA, trigger)
    monetary_columns = get_monetary_columns(snapshots)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if processed_keys.has_batch(batch_id):
            return
        new_df = drop_copies(batch_df)
        if processed_keys.exists():
            new_df = new_df.join(
                read_matching_rows(processed_keys, batch_df, [MONTH]),
                list(KEYS),
                "left_anti",
            )
        new_df = checkpoint(new_df)
        # Write the keys last, so a retry after a failure between the writes sees the same new rows.
        upsert_batch(
            metrics_table,
            batch_id,
            _compute_monthly_metrics(new_df, monetary_columns),
            _merge_monthly_metrics,
        )
        processed_keys.upsert(new_df.select(*KEYS), batch_id)

    values = array_of(map(quoted, monetary_columns)).alias(VALUES)
    run_foreach_batch(
        snapshots.select(*KEYS, values), metrics_table, process_batch, trigger
    )
    return metrics_table.read().drop("suma")


def _compute_monthly_metrics(
    snapshots: DataFrame, monetary_columns: list[str]
) -> DataFrame:
    value = F.col(VALUE)
    agg_exprs = (
        F.count("*"),
        F.count_if(value.isNull()),
        F.count_if(value == 0),
        F.sum(value),
    )
    return (
        explode_values(snapshots)
        .groupBy(MONTH, COLUMN_INDEX)
        .agg(
            *(
                expr.alias(name)
                for name, expr in zip(_METRIC_COLUMNS, agg_exprs, strict=True)
            )
        )
        .select(
            MONTH, lookup_column_name(monetary_columns).alias(COLUMN), *_METRIC_COLUMNS
        )
    )


def _merge_monthly_metrics(tallies: DataFrame) -> DataFrame:
    non_null_count = F.col("n_clientes") - F.col("n_nulos")
    return (
        tallies.groupBy(MONTH, COLUMN)
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
        .withColumns(
            {
                "media": F.try_divide("suma", non_null_count),
                "alarma": F.col("n_ceros") == non_null_count,
            }
        )
    )
