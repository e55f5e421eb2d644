"""Streaming updates of each customer's latest history features for scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.windows import customer_timeline, trailing_window
from ebbwatch.operators.cleaning import deduplicate_customer_histories
from ebbwatch.operators.history import (
    ROLLING_LOOKBACK,
    build_history_features,
    with_history,
)
from ebbwatch.schema import CUSTOMER, KEYS, MONTH, SNAPSHOT_SCHEMA
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.store import OutputStore
from ebbwatch.sources.tables import SNAPSHOTS
from ebbwatch.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_foreach_batch,
    upsert_batch,
    read_table_stream,
)

VARIABLES = ("mrentabilidad", "mcuentas_saldo", "ctrx_quarter")
FEATURES = build_history_features(
    VARIABLES, lags=[1], deltas=[1], rolling=["max", "min", "mean"]
)

_RECENT_ROWS = "recent_rows"


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one row per customer with the history features for their latest month.

    Each row also stores the seven snapshots in its window, so that the features can be
    recomputed when a snapshot arrives late.
    """
    store = OutputStore.open(spark, output_dir, "latest_features")
    features_table = KeyedTable(
        store, "latest_features", [CUSTOMER], partitioned_by=CUSTOMER
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(
            features_table,
            batch_id,
            batch_df,
            _compute_latest_features,
            _explode_recent_snapshots,
        )

    snapshots = read_table_stream(spark, data_dir, SNAPSHOTS, SNAPSHOT_SCHEMA, trigger)
    run_foreach_batch(
        snapshots.select(*KEYS, *VARIABLES), features_table, process_batch, trigger
    )
    return features_table.read().drop(_RECENT_ROWS)


def _explode_recent_snapshots(latest: DataFrame) -> DataFrame:
    return latest.select(CUSTOMER, F.inline(_RECENT_ROWS))


def _compute_latest_features(snapshots: DataFrame) -> DataFrame:
    recent_rows = F.collect_list(F.struct(MONTH, *VARIABLES)).over(
        trailing_window(ROLLING_LOOKBACK + 1)
    )
    is_newest = F.lead(MONTH).over(customer_timeline()).isNull()
    feature_names = (feature.name for feature in FEATURES)
    return (
        with_history(deduplicate_customer_histories(snapshots, VARIABLES), FEATURES)
        .withColumns({_RECENT_ROWS: recent_rows, "is_newest": is_newest})
        .filter("is_newest")
        .select(
            *KEYS, F.size(_RECENT_ROWS).alias("n_filas"), *feature_names, _RECENT_ROWS
        )
    )
