"""Profit metrics for a retention campaign.

Customers are contacted in descending score order, with ties broken by customer ID. A contact is
profitable only if the customer would churn in two months; next month's churners cannot be retained.

The operators take *scored* rows: group columns, the customer ID, ``predicted`` and ``hit``.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.execution import with_join_hint, checkpoint, checkpoint_without_stats
from ebbwatch.functions.numbers import flag
from ebbwatch.functions.sql import literal_array
from ebbwatch.functions.windows import first_per_key
from ebbwatch.operators.labels import LATER_MONTHS, count_later_months, is_churner
from ebbwatch.operators.ranking import (
    GROUP_ROWS,
    ROWS_BEFORE,
    RUNNING_TOTAL,
    SLICE,
    SLICE_ROWS,
    SLICE_TOTAL,
    TOTAL_BEFORE,
    Ranking,
    Slicer,
)
from ebbwatch.schema import CUSTOMER, KEYS, MONTH, POSITION, SCORE

HIT = "hit"
CUSTOMER_COUNT = "n_clientes"
CONTACTS = "contactos"
HITS = "aciertos"
GAIN = "ganancia"
CUMULATIVE_GAIN = "ganancia_acumulada"
THRESHOLD = "umbral_optimo"
BEST_CUTOFF = "cliente"
PEAK_GAIN = "ganancia_max"
PLATEAU_GAIN = "ganancia_media_meseta"
STATISTICS = (THRESHOLD, BEST_CUTOFF, PEAK_GAIN, PLATEAU_GAIN)


@dataclass(frozen=True)
class Payoff:
    """The reward and cost of a contact, and the half-width of the plateau around the peak."""

    reward: int = 780_000
    cost: int = 20_000
    plateau_reach: int = 500

    @property
    def break_even(self) -> float:
        """The churn probability at which a contact's expected profit is zero."""
        return self.cost / (self.reward + self.cost)

    def gain(self, hits: Column, contacts: Column) -> Column:
        """Return the profit for the given numbers of hits and contacts."""
        return (
            hits.cast("long") * (self.reward + self.cost)
            - contacts.cast("long") * self.cost
        )


PAYOFF = Payoff()


def with_outcomes(
    scores: DataFrame, snapshots: DataFrame, months: Iterable[int]
) -> DataFrame:
    """Return the scores that have a snapshot in the given months, with a 0/1 ``hit`` column."""
    months = list(months)
    outcomes = count_later_months(snapshots, months).withColumn(
        HIT, flag(F.col(LATER_MONTHS) == 1)
    )
    return scores.filter(F.col(MONTH).isin(months)).join(outcomes, list(KEYS))


def with_hit(labelled: DataFrame) -> DataFrame:
    """Add the ``hit`` column to labelled rows."""
    return labelled.withColumn(HIT, flag(is_churner(include_next_month=False)))


def compute_threshold_gain(
    scored: DataFrame,
    group_cols: Sequence[str],
    threshold: Column | float,
    payoff: Payoff = PAYOFF,
) -> DataFrame:
    """Compute contacts, hits and gain per group for customers scoring at or above the threshold."""
    is_contacted = F.col(SCORE) >= threshold
    counts = scored.groupBy(*group_cols).agg(
        F.count("*").alias(CUSTOMER_COUNT),
        F.count_if(is_contacted).alias(CONTACTS),
        F.count_if(is_contacted & (F.col(HIT) == 1)).alias(HITS),
    )
    return counts.withColumn(GAIN, payoff.gain(F.col(HITS), F.col(CONTACTS)))


def compute_top_n_gain(
    scored: DataFrame,
    group_cols: Sequence[str],
    sizes: Sequence[int],
    payoff: Payoff = PAYOFF,
) -> DataFrame:
    """Compute contacts, hits and gain for the top ``n`` customers, per group and size ``n``."""

    def last_position(size: Column) -> Column:
        return F.least(size, F.col(GROUP_ROWS)) - 1

    return (
        _build_ranking(scored, group_cols)
        .at(F.transform(literal_array(sizes), last_position))
        .withColumn("n", F.explode(literal_array(sizes)))
        .filter(F.col(POSITION) == last_position(F.col("n")))
        .withColumns({CONTACTS: F.col(POSITION) + 1, HITS: F.col(RUNNING_TOTAL)})
        .select(
            *group_cols,
            "n",
            CONTACTS,
            HITS,
            payoff.gain(F.col(HITS), F.col(CONTACTS)).alias(GAIN),
        )
    )


def compute_gain_curves(
    scored: DataFrame, group_cols: Sequence[str], payoff: Payoff = PAYOFF
) -> DataFrame:
    """Rank customers, adding ``posicion``, individual ``ganancia`` and ``ganancia_acumulada``."""
    gains = {
        GAIN: payoff.gain(F.col(HIT), F.lit(1)),
        CUMULATIVE_GAIN: _cumulative_gain(payoff),
    }
    return _build_ranking(scored, group_cols).all_rows().withColumns(gains)


def compute_gain_statistics(
    scored: DataFrame,
    group_cols: Sequence[str],
    payoff: Payoff = PAYOFF,
    slicer: Slicer | None = None,
) -> DataFrame:
    """Return the exact result of ``compute_curve_statistics``, sorting only slices near the peak.

    Passing a ``slicer`` skips materializing the rows, which is useful when many rows are generated
    from a small input.
    """
    ranking = _build_ranking(scored, group_cols, slicer)
    rows_near_peak = ranking.rows_in(
        _slices_near_peak(ranking.slices(), group_cols, payoff)
    )
    return compute_curve_statistics(rows_near_peak, group_cols, payoff)


def compute_curve_statistics(
    curves: DataFrame, group_cols: Sequence[str], payoff: Payoff = PAYOFF
) -> DataFrame:
    """Summarize the first global maximum of each curve from ``compute_gain_curves`` in one row.

    ``ganancia_max`` is the peak gain, ``cliente`` its 0-based position, ``umbral_optimo`` its score
    and ``aciertos`` the cumulative hits. ``ganancia_media_meseta``, the plateau gain, is the mean
    around the peak, which is less sensitive to noise. ``n_clientes`` is the curve's length.
    """
    peak = F.col("peak")
    metrics = {
        CUSTOMER_COUNT: F.col(GROUP_ROWS),
        THRESHOLD: peak[SCORE],
        BEST_CUTOFF: peak[POSITION],
        HITS: peak[RUNNING_TOTAL],
        PEAK_GAIN: -peak["loss"],
    }
    return (
        _filter_peak_and_plateau_candidates(curves, group_cols, payoff)
        .withColumn("peak", _first_peak(payoff).over(Window.partitionBy(*group_cols)))
        .withColumns(metrics)
        .groupBy(*group_cols, *metrics)
        .agg(_mean_plateau_gain(payoff).alias(PLATEAU_GAIN))
    )


def approximate_best_thresholds(
    scored: DataFrame,
    group_cols: Sequence[str],
    resolution: int = 1000,
    payoff: Payoff = PAYOFF,
) -> DataFrame:
    """Find a near-optimal score threshold, ``umbral``, per group without sorting the customers.

    Scores are aggregated map-side into equal-width bins. A bin is split only while a cutoff inside
    it could beat the best cutoff between bins by more than the cost of contacting one in
    ``resolution`` customers, which bounds the loss. The chosen threshold's metrics are exact.
    """
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(F.desc("umbral"))
    size, hits, min_score, max_score = map(F.col, ("rows", HITS, "umbral", "highest"))
    totals = {
        CUSTOMER_COUNT: F.sum(size).over(group_window),
        CONTACTS: F.sum(size).over(running_window),
        GAIN: payoff.gain(
            F.sum(hits).over(running_window), F.sum(size).over(running_window)
        ),
    }
    # Upper bound on the gain within a bin, reached if all of its hits rank first.
    upper_bound = F.col(GAIN) + (size - hits) * payoff.cost
    tolerance = F.ceil(F.col(CUSTOMER_COUNT) / resolution) * payoff.cost
    needs_split = (upper_bound > F.max(GAIN).over(group_window) + tolerance) & (
        min_score < max_score
    )

    def aggregate_bins(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols, "band").agg(
            F.min(SCORE).alias("umbral"),
            F.max(SCORE).alias("highest"),
            F.count("*").alias("rows"),
            F.sum(HIT).alias(HITS),
        )

    bin_index = F.floor(
        F.least(F.greatest(SCORE, F.lit(0.0)), F.lit(1.0)) * 4 * resolution
    )
    binned_df = scored.select(*group_cols, SCORE, HIT, bin_index.alias("band"))
    bins = aggregate_bins(binned_df)
    while True:
        evaluated = checkpoint_without_stats(
            bins.withColumns(totals).withColumn("coarse", needs_split)
        )
        bins_to_split = evaluated.filter("coarse").select(
            *group_cols, "band", min_score, max_score
        )
        if bins_to_split.isEmpty():
            candidates = evaluated.select(
                *group_cols, CUSTOMER_COUNT, "umbral", CONTACTS, GAIN
            )
            return first_per_key(candidates, group_cols, [F.desc(GAIN), CONTACTS])
        sub_bin = F.floor(
            (F.col(SCORE) - min_score) / (max_score - min_score) * resolution
        )
        binned_df = binned_df.join(with_join_hint(bins_to_split), [*group_cols, "band"])
        binned_df = checkpoint(
            binned_df.select(
                *group_cols, SCORE, HIT, F.xxhash64("band", sub_bin).alias("band")
            )
        )
        bins = (
            evaluated.filter(~F.col("coarse"))
            .select(bins.columns)
            .union(aggregate_bins(binned_df))
        )


def _build_ranking(
    scored: DataFrame, group_cols: Sequence[str], slicer: Slicer | None = None
) -> Ranking:
    df = scored.select(*group_cols, CUSTOMER, SCORE, HIT)
    return (
        Ranking(df, group_cols, slicer, HIT)
        if slicer
        else Ranking.of(df, group_cols, running=HIT)
    )


def _cumulative_gain(payoff: Payoff) -> Column:
    return payoff.gain(F.col(RUNNING_TOTAL), F.col(POSITION) + 1)


def _slices_near_peak(
    slices: DataFrame, group_cols: Sequence[str], payoff: Payoff
) -> DataFrame:
    """Return the slices that may contain the peak, and those within ``plateau_reach`` of them.

    The gain at the end of each slice is known from the totals. A slice cannot contain the peak if
    it would stay below the highest of those gains even with all of its hits ranked first.
    """
    group_window = Window.partitionBy(*group_cols)
    start = F.col(ROWS_BEFORE)
    hits_before = F.col(TOTAL_BEFORE)
    hits = F.col(SLICE_TOTAL)
    end = start + F.col(SLICE_ROWS)
    may_contain_peak = payoff.gain(hits_before + hits, start + hits) >= F.col(
        "_best_end"
    )
    range_start = (
        F.min(F.when(may_contain_peak, start)).over(group_window) - payoff.plateau_reach
    )
    range_end = (
        F.max(F.when(may_contain_peak, end)).over(group_window) + payoff.plateau_reach
    )
    return (
        slices.withColumn(
            "_best_end", F.max(payoff.gain(hits_before + hits, end)).over(group_window)
        )
        .withColumn("_near", (end > range_start) & (start < range_end))
        .filter("_near")
        .drop("_best_end", "_near")
    )


def _first_peak(payoff: Payoff) -> Column:
    """Build an aggregate that selects the first row with the highest cumulative gain."""
    return F.min(
        F.struct(
            (-_cumulative_gain(payoff)).alias("loss"), POSITION, SCORE, RUNNING_TOTAL
        )
    )


def _filter_peak_and_plateau_candidates(
    curves: DataFrame, group_cols: Sequence[str], payoff: Payoff
) -> DataFrame:
    """Keep the rows that can affect the peak or plateau, at most ``4 * plateau_reach`` per slice.

    The curve rises only at hits, so the hits and the first row determine it. A row can be on the
    plateau only if it is near its slice's peak or, if the global peak is in another slice, near a
    slice boundary.
    """
    position = F.col(POSITION)
    start = F.col(ROWS_BEFORE)
    slice_peak = _first_peak(payoff).over(Window.partitionBy(*group_cols, SLICE))
    reference_positions = (
        F.col("own_peak")[POSITION],
        start,
        start + F.col(SLICE_ROWS),
    )
    distance = F.least(
        *(F.abs(position - reference) for reference in reference_positions)
    )
    return (
        curves.filter((F.col(HIT) == 1) | (position == 0))
        .withColumn("own_peak", slice_peak)
        .filter(distance <= payoff.plateau_reach)
    )


def _mean_plateau_gain(payoff: Payoff) -> Column:
    """Build an aggregate over a curve's hits for the mean gain around the peak.

    The range is clipped to the curve's bounds. Cumulative hits at each position equal those at the
    peak, minus the hits in between for earlier positions, or plus them for later positions.
    """
    position = F.col(POSITION)
    peak = F.col(BEST_CUTOFF)
    start = F.greatest(peak - payoff.plateau_reach, F.lit(0))
    end = F.least(peak + payoff.plateau_reach, F.col(CUSTOMER_COUNT))
    length = end - start
    correction = (
        F.when(position.between(start, peak), start - position)
        .when(position.between(peak, end), end - position)
        .otherwise(0)
    )
    summed_hits = length * F.col(HITS) + F.sum(correction * F.col(HIT))
    summed_contacts = F.shiftright(length * (start + 1 + end), 1)
    return payoff.gain(summed_hits, summed_contacts) / length
