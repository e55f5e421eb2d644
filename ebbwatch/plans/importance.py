"""Jobs that read the saved feature importances of previously trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.execution import checkpoint
from ebbwatch.functions.sql import literal_array
from ebbwatch.operators import importance
from ebbwatch.operators.importance import IMPORTANCE, SEED_COUNT
from ebbwatch.schema import EXPERIMENT, FEATURE, POSITION, SEED
from ebbwatch.sources.store import OutputStore
from ebbwatch.sources.tables import IMPORTANCES, read_snapshots, read_table


def importance_across_seeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate feature importances across seeds and write one ranking per experiment."""
    store = OutputStore.open(spark, output_dir, "importance")
    ranking = importance.combine_seeds(_lists(spark, data_dir))
    columns = (EXPERIMENT, FEATURE, SEED_COUNT, IMPORTANCE, "share", POSITION)
    store.write_table("importance_ranking", ranking.select(*columns))
    return store.read("importance_ranking")


def canary_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each noise column's rank per experiment and how many real features outrank it."""
    noise_ranks = importance.locate_noise_features(
        importance.combine_seeds(_lists(spark, data_dir))
    )
    return noise_ranks.select(
        EXPERIMENT, FEATURE, IMPORTANCE, POSITION, "reales_antes", "reales_despues"
    )


def importance_pruning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_key: tuple[str, int] | None = None,
) -> DataFrame:
    """Return each model's low-importance features and write snapshots pruned for one model.

    ``model_key`` is the (experiment, seed) pair whose low-importance features are dropped. It
    defaults to the first pair in sort order.
    """
    importances_df = _lists(spark, data_dir)
    low_importance_df = checkpoint(
        importance.find_low_importance_features(importances_df)
    )
    snapshots = read_snapshots(spark, data_dir)
    selected_key = (
        model_key
        or importances_df.select(EXPERIMENT, SEED).orderBy(EXPERIMENT, SEED).first()
    )
    if selected_key:
        experiment, seed = selected_key
        features_to_drop = low_importance_df.filter(
            (F.col(EXPERIMENT) == experiment) & (F.col(SEED) == seed)
        )
        store = OutputStore.open(spark, output_dir, "pruned")
        store.write_snapshots(
            "pruned_snapshots", importance.drop_features(snapshots, features_to_drop)
        )
    is_snapshot_column = F.array_contains(
        literal_array(snapshots.columns), F.col(FEATURE)
    )
    return low_importance_df.withColumn("en_tabla", is_snapshot_column)


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, IMPORTANCES).distinct()
