"""Histograms, box plots and quartiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.execution import with_join_hint, broadcast_if_small, checkpoint
from ebbwatch.functions.numbers import numbers_sql
from ebbwatch.functions.sql import literal_array
from ebbwatch.operators.cells import VALUE, lookup_column_name, build_monthly_sketches
from ebbwatch.operators.ranking import GROUP_ROWS, SortOrder, Ranking, Slicer
from ebbwatch.schema import CUSTOMER, MONTH, POSITION

SERIES = "serie"
QUARTILES = {"q1": 0.25, "mediana": 0.5, "q3": 0.75}

_FENCE_FACTOR = 1.5
# Keeps a quartile's rank error within about 0.3% of the row count.
_SKETCH_SIZE = 1000


def stack_series(snapshots: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    """Unpivot each snapshot's named expressions into ``serie`` and ``value``, dropping nulls."""
    values = [value.cast("double").alias(name) for name, value in series.items()]
    return snapshots.unpivot(CUSTOMER, values, SERIES, VALUE).filter(
        F.col(VALUE).isNotNull()
    )


def compute_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bins: int
) -> DataFrame:
    """Compute an equal-width histogram over each group's value range, including empty bins.

    Each ``bin`` has edges ``desde`` and ``hasta`` and a count ``n``. If all of a group's
    values are equal, its range is widened by 0.5 on both sides.
    """
    df = checkpoint(
        df.select(*group_cols, value_col).filter(F.col(value_col).isNotNull())
    )
    margin = F.when(F.min(value_col) == F.max(value_col), 0.5).otherwise(0.0)
    ranges = checkpoint(
        df.groupBy(*group_cols).agg(
            (F.min(value_col) - margin).alias("low"),
            (F.max(value_col) + margin).alias("high"),
        )
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_index = F.least(
        F.floor(bins * (F.col(value_col) - low) / span), F.lit(bins - 1)
    )
    counts = (
        df.join(with_join_hint(ranges), list(group_cols))
        .groupBy(*group_cols, bin_index.cast("int").alias("bin"))
        .agg(F.count("*").alias("n"))
    )
    edges = ranges.withColumn("bin", F.explode(literal_array(range(bins)))).select(
        *group_cols,
        "bin",
        (low + span * F.col("bin") / bins).alias("desde"),
        (low + span * (F.col("bin") + 1) / bins).alias("hasta"),
    )
    return edges.join(counts, [*group_cols, "bin"], "left").fillna({"n": 0})


def compute_box_plot_statistics(series: DataFrame) -> DataFrame:
    """Compute the exact quartiles, min, max, whiskers and outlier count of each ``serie``.

    Quartiles are interpolated between adjacent values, which are found without a full sort.
    """
    series = checkpoint(series)
    last_index = F.col(GROUP_ROWS) - 1
    positions = [
        round_fn(q * last_index)
        for q in QUARTILES.values()
        for round_fn in (F.floor, F.ceil)
    ]
    quartiles = (
        Ranking(series, [SERIES], Slicer.fit(series, SortOrder(VALUE)))
        .at(F.array(*positions))
        .groupBy(SERIES, GROUP_ROWS)
        .agg(
            *(_interpolate(q * last_index).alias(name) for name, q in QUARTILES.items())
        )
    )
    fence_offset = _FENCE_FACTOR * (F.col("q3") - F.col("q1"))
    is_inlier = F.col(VALUE).between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        series.join(broadcast_if_small(quartiles), SERIES)
        .groupBy(SERIES)
        .agg(
            F.count("*").alias("n"),
            F.min(VALUE).alias("minimo"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.max(VALUE).alias("maximo"),
            F.min(F.when(is_inlier, F.col(VALUE))).alias("bigote_inf"),
            F.max(F.when(is_inlier, F.col(VALUE))).alias("bigote_sup"),
            F.count_if(~is_inlier).alias("n_atipicos"),
        )
    )


def approximate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute KLL sketch quartiles and the exact count, min and max per month and ``columna``.

    A quartile is one of the column's values, and may differ between runs within the sketch's error.
    ``percentile_approx`` would buffer up to 50,000 boxed values per month and column in every task.
    """
    summary_exprs = [
        f"struct(count({x}) AS n, min({x}) AS low, max({x}) AS high,"
        f" kll_sketch_agg_double({x}, {_SKETCH_SIZE}) AS sketch)"
        for x in numbers_sql(df, columns)
    ]
    partial_summary = F.col(VALUE)

    def estimate_quartile(name: str) -> Column:
        estimate = F.kll_sketch_get_quantile_double("sketch", F.lit(QUARTILES[name]))
        return F.when(F.col("n") > 0, estimate).alias(name)

    return (
        build_monthly_sketches(df, summary_exprs)
        .groupBy(MONTH, lookup_column_name(columns).alias("columna"))
        .agg(
            F.sum(partial_summary["n"]).alias("n"),
            F.min(partial_summary["low"]).alias("minimo"),
            F.max(partial_summary["high"]).alias("maximo"),
            F.kll_merge_agg_double(partial_summary["sketch"], _SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .select(
            MONTH,
            "columna",
            "n",
            "minimo",
            *map(estimate_quartile, QUARTILES),
            "maximo",
        )
    )


def _interpolate(position: Column) -> Column:
    """Build an aggregate that linearly interpolates the value at a fractional position."""

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col(POSITION) == index, F.col(VALUE)))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (position - F.floor(position)) * (upper - lower)
