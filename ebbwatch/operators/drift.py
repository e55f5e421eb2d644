"""Distribution drift of columns relative to a baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.execution import checkpoint
from ebbwatch.functions.numbers import numbers_sql
from ebbwatch.functions.sql import array_of
from ebbwatch.operators.cells import (
    COLUMN_INDEX,
    VALUE,
    VALUES,
    lookup_column_name,
    explode_values,
)
from ebbwatch.operators.profiling import COLUMN
from ebbwatch.operators.ranking import GROUP_ROWS, SortOrder, Ranking, Slicer
from ebbwatch.schema import KEYS, MONTH

_QUANTILES = 10
_NULL_BIN = -1
# Additive smoothing for every bin's count, to avoid log(0) on empty bins.
_SMOOTHING = 0.5


def compute_psi(
    snapshots: DataFrame, columns: Sequence[str], baseline_months: Sequence[int]
) -> DataFrame:
    """Compute the population stability index, ``psi``, per column and non-baseline month.

    Bin edges are the distinct exact deciles of the baseline. Each edge gets its own bin, so that a
    frequent value such as 0 is tracked separately. Each interval around the edges also gets a bin,
    as do nulls. The result is empty if there are no baseline rows.
    """
    values = array_of(numbers_sql(snapshots, columns)).alias(VALUES)
    cells = explode_values(checkpoint(snapshots.select(*KEYS, values)))
    in_baseline = F.col(MONTH).isin(list(baseline_months))
    value = F.col(VALUE)

    baseline_cells = cells.filter(in_baseline & value.isNotNull())
    ranking = Ranking(
        baseline_cells,
        [COLUMN_INDEX],
        Slicer.fit(baseline_cells, SortOrder(VALUE), 20 * _QUANTILES),
    )
    positions = (
        F.ceil(F.col(GROUP_ROWS) * step / _QUANTILES) - 1
        for step in range(1, _QUANTILES)
    )
    deciles = ranking.at(F.array(*positions)).groupBy(COLUMN_INDEX)
    # Safe to broadcast: one row per column.
    deciles = F.broadcast(deciles.agg(F.collect_set(value + 0.0).alias("edges")))

    edges = F.coalesce("edges", F.array())
    num_edges_below = F.size(F.filter(edges, lambda edge: edge < value))
    bin_index = F.when(value.isNull(), _NULL_BIN).otherwise(
        2 * num_edges_below + F.array_contains(edges, value).cast("int")
    )
    counts = checkpoint(
        cells.join(deciles, COLUMN_INDEX, "left")
        .groupBy(
            F.when(~in_baseline, F.col(MONTH)).alias(MONTH),
            COLUMN_INDEX,
            (2 * F.size(edges) + 2).alias("n_bins"),
            bin_index.alias("bin"),
        )
        .count()
        .groupBy(MONTH, COLUMN_INDEX, "n_bins")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )

    baseline = counts.filter(F.col(MONTH).isNull()).select(
        COLUMN_INDEX, F.col("counts").alias("base")
    )
    all_bins = F.explode(F.sequence(F.lit(_NULL_BIN), F.col("n_bins") - 2))
    histogram_window = Window.partitionBy(MONTH, COLUMN_INDEX)
    proportions = {}
    for name in ("base", "counts"):
        count = F.coalesce(F.try_element_at(name, "bin"), F.lit(0)) + _SMOOTHING
        proportions[name] = count / F.sum(count).over(histogram_window)
    expected, actual = F.col("base"), F.col("counts")
    return (
        counts.filter(F.col(MONTH).isNotNull())
        .join(baseline, COLUMN_INDEX)
        .withColumn("bin", all_bins)
        .withColumns(proportions)
        .groupBy(MONTH, lookup_column_name(columns).alias(COLUMN), "n_bins")
        .agg(F.sum((actual - expected) * F.log(actual / expected)).alias("psi"))
    )
