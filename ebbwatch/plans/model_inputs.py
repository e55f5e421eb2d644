"""Training and scoring datasets for the model jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.execution import broadcast_if_small, checkpoint
from ebbwatch.operators.cleaning import coerce_text_numbers
from ebbwatch.operators.labels import label_keys, get_labelled_snapshots, get_last_month
from ebbwatch.operators.recipes import FULL, FeatureRecipe
from ebbwatch.operators.sampling import undersample_filter
from ebbwatch.plans.feature_tables import FEATURES, feature_parts, read_features
from ebbwatch.schema import KEYS, LABEL_COLUMNS, MONTH
from ebbwatch.sources.store import OutputStore, fingerprint, checkpoint_columnar
from ebbwatch.sources.tables import (
    SNAPSHOTS,
    read_extract,
    read_snapshots,
    get_table_fingerprint,
)

logger = logging.getLogger(__name__)


def load_model_rows(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[int],
    predicate: Column | None = None,
) -> DataFrame:
    """Load labelled snapshots for the given months, casting numeric strings to numbers."""
    return coerce_text_numbers(
        get_labelled_snapshots(read_extract(spark, data_dir), months, predicate)
    )


def load_train_test_rows(
    spark: SparkSession,
    data_dir: str,
    train_months: Sequence[int],
    test_months: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Load the undersampled training set and the full test set, checkpointed in a single pass."""
    is_test = F.col(MONTH).isin(list(test_months))
    months = [*train_months, *test_months]
    df = checkpoint(
        load_model_rows(spark, data_dir, months, is_test | undersample_filter())
    )
    return df.filter(~is_test), df.filter(is_test)


def load_labelled_keys(
    spark: SparkSession, data_dir: str, predicate: Column
) -> DataFrame:
    """Load the keys and labels matching ``predicate``, ready to join to a feature table."""
    return broadcast_if_small(
        label_keys(read_extract(spark, data_dir)).filter(predicate)
    )


def wide_rows(
    store: OutputStore, data_dir: str, predicate: Column, recipe: FeatureRecipe = FULL
) -> tuple[DataFrame, str]:
    """Return checkpointed features and labels matching ``predicate``, and a source fingerprint.

    Reuses the store's feature table unless it is stale: built from a different extract, or missing
    any requested rows. Otherwise, computes the recipe's features for the requested rows only.
    """
    spark = store.spark
    keys = load_labelled_keys(
        spark, data_dir, predicate & ~F.col(MONTH).isin(list(recipe.dropped_months))
    )
    source_fingerprint = get_table_fingerprint(spark, data_dir, SNAPSHOTS)
    if store.has(FEATURES):
        latest_part = feature_parts(store)[-1]
        features_df = read_features(store).drop(*LABEL_COLUMNS)
        is_same_source = (
            latest_part.metadata.get("source", source_fingerprint) == source_fingerprint
        )
        if (
            is_same_source
            and keys.select(*KEYS).subtract(features_df.select(*KEYS)).isEmpty()
        ):
            return checkpoint(features_df.join(keys, list(KEYS))), fingerprint(
                source_fingerprint, latest_part.path
            )
        logger.warning(
            "The stored feature table is out of date; computing the features instead."
        )
    snapshots = read_snapshots(spark, data_dir).filter(
        F.col(MONTH) <= (get_last_month(keys) or 0)
    )
    return checkpoint_columnar(recipe.apply(snapshots, keys)), fingerprint(
        source_fingerprint, recipe
    )
