"""Feature importances: aggregation across seeds, comparison with noise features, and pruning.

A run is identified by its experiment and seed. Each window partition holds the distinct features
of one experiment, so its size is bounded by the column count of that experiment's table.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.operators.sampling import NOISE_PREFIX
from ebbwatch.schema import EXPERIMENT, FEATURE, KEYS, POSITION, SEED

IMPORTANCE = "importance"
PERCENTAGE = "importance_pct"
IS_NOISE = "es_canarito"
SEED_COUNT = "n_semillas"


def rank_features(importances: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Add each feature's ``share`` of its group's total, its zero-based rank, and a noise flag."""
    group_window = Window.partitionBy(*group_columns)
    rank = F.row_number().over(group_window.orderBy(F.desc(IMPORTANCE), FEATURE))
    return importances.withColumns(
        {
            "share": F.try_divide(IMPORTANCE, F.sum(IMPORTANCE).over(group_window)),
            POSITION: rank.cast("long") - 1,
            IS_NOISE: F.col(FEATURE).startswith(NOISE_PREFIX),
        }
    )


def combine_seeds(importances: DataFrame) -> DataFrame:
    """Rank the features common to all seeds of each experiment by their summed importance."""
    seed_counts = importances.groupBy(EXPERIMENT).agg(
        F.count_distinct(SEED).alias(SEED_COUNT)
    )
    sums = importances.groupBy(EXPERIMENT, FEATURE).agg(
        F.count("*").alias(SEED_COUNT), F.sum(IMPORTANCE).alias(IMPORTANCE)
    )
    return rank_features(
        sums.join(seed_counts, [EXPERIMENT, SEED_COUNT], "left_semi"), [EXPERIMENT]
    )


def locate_noise_features(ranked: DataFrame) -> DataFrame:
    """Return each noise feature with the number of real features ranked above and below it."""
    window = Window.partitionBy(EXPERIMENT)
    real_count = F.count_if(~F.col(IS_NOISE))
    real_above = real_count.over(window.orderBy(POSITION))
    counts = {
        "reales_antes": real_above,
        "reales_despues": real_count.over(window) - real_above,
    }
    return ranked.withColumns(counts).filter(IS_NOISE)


def find_low_importance_features(
    importances: DataFrame, max_percent: float = 0.02
) -> DataFrame:
    """Return the non-key features with at most ``max_percent`` percent of their run's total."""
    totals = importances.groupBy(EXPERIMENT, SEED).agg(F.sum(IMPORTANCE).alias("total"))
    importance = F.col(IMPORTANCE)
    total = F.col("total")
    # Use decimals to avoid rounding errors for features exactly at the threshold.
    is_low = importance * F.lit(Decimal(100)) <= total * F.lit(
        Decimal(str(max_percent))
    )
    return (
        importances.join(totals.filter(total > 0), [EXPERIMENT, SEED])
        .filter(is_low & ~F.col(FEATURE).isin(*KEYS))
        .select(
            EXPERIMENT, SEED, FEATURE, (100.0 * importance / total).alias(PERCENTAGE)
        )
    )


def drop_features(df: DataFrame, features: DataFrame) -> DataFrame:
    """Drop the columns listed in the ``feature`` column, ignoring names not in ``df``."""
    to_drop = (
        features.filter(F.col(FEATURE).isin(df.columns)).select(FEATURE).distinct()
    )
    return df.drop(*(row[FEATURE] for row in to_drop.collect()))
