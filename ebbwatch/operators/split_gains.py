"""Estimate the sampling variability of a model's gain using repeated public/private splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.campaign import SAMPLING_SEED
from ebbwatch.execution import broadcast_if_small, checkpoint
from ebbwatch.functions.numbers import null_to_zero, exact_fraction_of
from ebbwatch.operators.gain import (
    BEST_CUTOFF,
    CONTACTS,
    GAIN,
    HIT,
    HITS,
    PAYOFF,
    THRESHOLD,
    Payoff,
    compute_threshold_gain,
    compute_gain_statistics,
)
from ebbwatch.operators.labels import LATER_MONTHS
from ebbwatch.operators.ranking import (
    SCORE_DESCENDING,
    GROUP_ROWS,
    RUNNING_TOTAL,
    Ranking,
    Slicer,
)
from ebbwatch.operators.sampling import (
    PRIVATE,
    PUBLIC,
    PUBLIC_FRACTION,
    SPLIT_TYPE,
    SPLIT,
    SPLIT_COUNT,
    stratified_splits,
)
from ebbwatch.schema import CUSTOMER, POSITION, SCORE

MODE = "modo"
BY_THRESHOLD = "prob"
BY_COUNT = "n_cliente"


def split_gains(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    num_splits: int = SPLIT_COUNT,
    public_fraction: float = PUBLIC_FRACTION,
    seed: int = SAMPLING_SEED,
    payoff: Payoff = PAYOFF,
) -> DataFrame:
    """Compute public and private contacts, hits and gain per group, split and ``modo``.

    Splits are stratified by the three labels, and gains are scaled to a full month. Cutoffs come
    from the peak of the whole group's gain curve: mode ``prob`` uses the score at the peak
    (``umbral``), and mode ``n_cliente`` uses each subset's fraction of the customer count at the
    peak (``cliente``).
    """
    fractions = {PUBLIC: public_fraction, PRIVATE: round(1 - public_fraction, 12)}
    stratum = F.least(F.col(LATER_MONTHS), F.lit(2)).alias("stratum")
    scored_df = checkpoint(scored_df.select(*group_cols, CUSTOMER, SCORE, HIT, stratum))
    slicer = Slicer.fit(scored_df, SCORE_DESCENDING)
    cutoffs = compute_gain_statistics(scored_df, group_cols, payoff, slicer).select(
        *group_cols, BEST_CUTOFF, THRESHOLD
    )
    customers = scored_df.join(broadcast_if_small(cutoffs), list(group_cols))
    splits_df = stratified_splits(
        customers, [*group_cols, "stratum"], num_splits, public_fraction, seed
    )

    subset_keys = [*group_cols, SPLIT, SPLIT_TYPE, BEST_CUTOFF]
    by_threshold = compute_threshold_gain(
        splits_df, [*subset_keys, THRESHOLD], F.col(THRESHOLD), payoff
    )
    by_count = _find_cutoffs_by_split_type(
        Ranking(splits_df, subset_keys, slicer, HIT), subset_keys, fractions
    )
    modes = F.array(
        _build_mode_struct(BY_THRESHOLD, F.col(CONTACTS), F.col(HITS)),
        _build_mode_struct(BY_COUNT, F.col(POSITION) + 1, F.col(RUNNING_TOTAL)),
    )
    counts = (
        null_to_zero(F.sum(F.when(F.col(SPLIT_TYPE) == subset, F.col(metric)))).alias(
            f"{metric}_{subset}"
        )
        for subset in fractions
        for metric in (CONTACTS, HITS)
    )
    gains = {
        f"{GAIN}_{subset}": payoff.gain(
            F.col(f"{HITS}_{subset}"), F.col(f"{CONTACTS}_{subset}")
        )
        / fraction
        for subset, fraction in fractions.items()
    }
    return (
        by_threshold.join(by_count, subset_keys, "left")
        .select(*subset_keys, F.col(THRESHOLD).alias("umbral"), F.inline(modes))
        .groupBy(*group_cols, SPLIT, MODE, BEST_CUTOFF, "umbral")
        .agg(*counts)
        .withColumns(gains)
    )


def unpivot_gains(gains: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot the output of ``split_gains`` to one ``ganancia`` row per subset (``tipo``)."""
    gain_cols = [
        F.col(f"{GAIN}_{subset}").alias(subset) for subset in (PUBLIC, PRIVATE)
    ]
    return gains.unpivot([*group_cols, SPLIT, MODE], gain_cols, SPLIT_TYPE, GAIN)


def _find_cutoffs_by_split_type(
    ranking: Ranking, subset_keys: Sequence[str], fractions: dict[str, float]
) -> DataFrame:
    """Return the last contact's position and cumulative hits for each subset that has contacts."""
    quotas = (
        F.when(
            F.col(SPLIT_TYPE) == subset,
            F.floor(exact_fraction_of(F.col(BEST_CUTOFF), fraction)).cast("long"),
        )
        for subset, fraction in fractions.items()
    )
    last_position = F.least(F.coalesce(*quotas), F.col(GROUP_ROWS)) - 1
    return ranking.at(F.array(last_position)).select(
        *subset_keys, POSITION, RUNNING_TOTAL
    )


def _build_mode_struct(name: str, contacts: Column, hits: Column) -> Column:
    return F.struct(F.lit(name).alias(MODE), contacts.alias(CONTACTS), hits.alias(HITS))
