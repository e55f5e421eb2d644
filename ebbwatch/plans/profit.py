"""Jobs that evaluate the profit of stored backtest scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.campaign import LAST_TEST_MONTH, TEST_MONTHS
from ebbwatch.execution import checkpoint
from ebbwatch.operators import gain
from ebbwatch.operators.distributions import compute_histogram
from ebbwatch.operators.ensembles import SEED_MEAN, with_seed_mean
from ebbwatch.operators.sampling import SPLIT_TYPE
from ebbwatch.operators.split_gains import MODE, unpivot_gains, split_gains
from ebbwatch.schema import CUSTOMER, EXPERIMENT, MONTH, POSITION, SCORE, SEED
from ebbwatch.sources.store import OutputStore
from ebbwatch.sources.tables import SEED_SCORES, TEST_SCORES, read_extract, read_scores

CAMPAIGN_SIZES = (10, 100, 1000, 10000)
CHART_POSITION_RANGE = (4000, 19999)
HIGHLIGHTED_SEED_COUNT = 6

_BACKTEST_KEYS = [EXPERIMENT, MONTH]


def gain_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's profit from contacting customers scored at or above break-even."""
    return gain.compute_threshold_gain(
        _load_scores_with_outcomes(spark, data_dir),
        _BACKTEST_KEYS,
        gain.PAYOFF.break_even,
    )


def gain_at_top_n(
    spark: SparkSession, data_dir: str, campaign_sizes: Sequence[int] = CAMPAIGN_SIZES
) -> DataFrame:
    """Compute each model's profit from contacting the top N customers, per campaign size."""
    return gain.compute_top_n_gain(
        _load_scores_with_outcomes(spark, data_dir), _BACKTEST_KEYS, campaign_sizes
    )


def gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full profit curve. ``en_tramo`` flags realistic campaign sizes."""
    return _build_chart_curves(
        _load_scores_with_outcomes(spark, data_dir), _BACKTEST_KEYS
    )


def seed_gain_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full profit curves for each seed and the seed mean to show seed variability."""
    return _build_chart_curves(
        _load_seed_scores_with_outcomes(spark, data_dir), [*_BACKTEST_KEYS, SEED]
    )


def gain_cutoff_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's optimal contact threshold without ranking customers."""
    return gain.approximate_best_thresholds(
        _load_scores_with_outcomes(spark, data_dir), _BACKTEST_KEYS
    )


def gain_stats_by_seed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the best cutoff, threshold, peak and plateau gain for each seed and the seed mean.

    ``destacada`` flags the mean and the top six plateau gains. Also writes one JSON document per
    experiment and month.
    """
    scored_df = _load_seed_scores_with_outcomes(spark, data_dir)
    plateau_rank = F.rank().over(
        Window.partitionBy(*_BACKTEST_KEYS).orderBy(F.desc(gain.PLATEAU_GAIN))
    )
    stats_df = checkpoint(
        gain.compute_gain_statistics(scored_df, [*_BACKTEST_KEYS, SEED]).select(
            *_BACKTEST_KEYS,
            SEED,
            *gain.STATISTICS,
            (F.col(gain.BEST_CUTOFF) + 1).alias(gain.CONTACTS),
            (
                (F.col(SEED) == SEED_MEAN) | (plateau_rank <= HIGHLIGHTED_SEED_COUNT)
            ).alias("destacada"),
        )
    )
    seed_entries = F.sort_array(
        F.collect_list(F.struct(SEED, F.struct(*gain.STATISTICS)))
    )
    documents_df = stats_df.groupBy(*_BACKTEST_KEYS).agg(
        F.map_from_entries(seed_entries).alias("semillas")
    )
    store = OutputStore.open(spark, output_dir, "seed_statistics")
    store.write_json("seed_statistics", documents_df, partition_by=_BACKTEST_KEYS)
    return stats_df


def plateau_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute a histogram of plateau gains across seeds to show seed sensitivity."""
    stats_df = gain.compute_gain_statistics(
        _load_scores_with_outcomes(spark, data_dir, SEED_SCORES),
        [*_BACKTEST_KEYS, SEED],
    )
    histogram_df = compute_histogram(stats_df, _BACKTEST_KEYS, gain.PLATEAU_GAIN, bins)
    return histogram_df.withColumnRenamed("n", "n_semillas")


def public_private_gain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's public/private profit on 50 stratified splits of the last test month.

    Also writes the gains in long format, with separate public and private rows.
    """
    scored_df = _load_scores_with_outcomes(spark, data_dir, months=[LAST_TEST_MONTH])
    gains_df = checkpoint(split_gains(scored_df, [EXPERIMENT]))
    store = OutputStore.open(spark, output_dir, "split_gains")
    store.write_table("split_gains", unpivot_gains(gains_df, [EXPERIMENT]))
    return gains_df


def public_private_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute gain histograms over 50 stratified splits, per seed, cutoff mode and split type."""
    group_cols = [EXPERIMENT, SEED]
    gains_df = split_gains(
        _load_scores_with_outcomes(spark, data_dir, SEED_SCORES, [LAST_TEST_MONTH]),
        group_cols,
    )
    unpivoted_df = unpivot_gains(gains_df, group_cols)
    histogram_df = compute_histogram(
        unpivoted_df, [*group_cols, MODE, SPLIT_TYPE], gain.GAIN, bins
    )
    return histogram_df.withColumnRenamed("n", "n_splits")


def _build_chart_curves(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    in_chart_range = F.col(POSITION).between(*CHART_POSITION_RANGE).alias("en_tramo")
    return gain.compute_gain_curves(scored_df, group_cols).select(
        *group_cols,
        CUSTOMER,
        SCORE,
        POSITION,
        gain.GAIN,
        gain.CUMULATIVE_GAIN,
        in_chart_range,
    )


def _load_seed_scores_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = with_seed_mean(
        read_scores(spark, data_dir, SEED_SCORES), _BACKTEST_KEYS
    )
    return gain.with_outcomes(scores_df, read_extract(spark, data_dir), TEST_MONTHS)


def _load_scores_with_outcomes(
    spark: SparkSession,
    data_dir: str,
    table_name: str = TEST_SCORES,
    months: Sequence[int] = TEST_MONTHS,
) -> DataFrame:
    scores_df = read_scores(spark, data_dir, table_name)
    return gain.with_outcomes(scores_df, read_extract(spark, data_dir), months)
