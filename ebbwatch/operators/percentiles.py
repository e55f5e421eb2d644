"""Customer percentile bins and ranks within each month, which are unaffected by inflation.

Values are ordered ascending with nulls last. A whole month is never sorted in a single task.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.execution import checkpoint
from ebbwatch.functions.numbers import numbers_sql
from ebbwatch.functions.sql import array_of, literal, quoted
from ebbwatch.operators import percentile_batches
from ebbwatch.operators.cells import (
    COLUMN_INDEX,
    VALUE,
    VALUES,
    explode_values,
    unpivot_to_cells,
)
from ebbwatch.operators.cleaning import drop_copies
from ebbwatch.operators.columns import PERCENTILE_SUFFIX, get_missing_columns
from ebbwatch.operators.ranking import (
    GROUP_ROWS,
    SLICE,
    SortOrder,
    Ranking,
    compute_slice_count,
)
from ebbwatch.schema import CUSTOMER, KEYS, MONTH, POSITION

BINS = 20

# Only slices containing a bin boundary are sorted; this ratio keeps them a small minority.
_SLICES_PER_BIN = 10
_SAMPLES_PER_SLICE = 10


@dataclass(frozen=True)
class ColumnSlicer:
    """Cut points for each column of ``values``, so that counts are sliced as finely as amounts.

    Each cut point is a (value, customer) pair, so it can split a run of tied values.
    """

    cuts: np.ndarray
    order: SortOrder = SortOrder(VALUE)

    @classmethod
    def fit(cls, checkpointed: DataFrame, column_count: int, at_least: int) -> Self:
        """Estimate cut points from a bounded sample. They affect performance, not the result."""
        row_count = checkpointed.count()
        slice_count = compute_slice_count(
            checkpointed.sparkSession, row_count, at_least
        )
        sample = checkpointed.sample(
            min(_SAMPLES_PER_SLICE * slice_count / max(row_count, 1), 1.0), seed=0
        )
        customers, values = (
            col.combine_chunks() for col in sample[CUSTOMER, VALUES].toArrow()
        )
        sort_keys = percentile_batches.places(customers, values, column_count)
        return cls(np.sort(sort_keys)[:, _SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE].copy())

    def assign(self, df: DataFrame) -> DataFrame:
        """Explode ``values`` and assign each element a ``slice`` within its column."""
        find_slices = F.arrow_udf(
            percentile_batches.slices_function(self.cuts), "array<int>"
        )
        cells = explode_values(df.withColumn(SLICE, find_slices(CUSTOMER, VALUES)))
        return cells.withColumn(SLICE, F.col(SLICE)[F.col(COLUMN_INDEX)])


def with_percentile_bins(
    snapshots: DataFrame, columns: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Add each missing ``<column>_percentil``: exact monthly ``ntile``, ties broken by customer.

    Bin boundaries are computed once, and every snapshot is then compared against them. This avoids
    a per-column sort and a self-join, at the cost of evaluating the input columns twice.
    """
    names = get_missing_columns(
        snapshots, (name + PERCENTILE_SUFFIX for name in columns)
    )
    if not names:
        return snapshots
    packed = _with_values(
        snapshots, [name.removesuffix(PERCENTILE_SUFFIX) for name in names]
    )
    return _values_to_bins(
        packed, checkpoint(packed.select(*KEYS, VALUES)), names, bins
    )


def monthly_percentile_bins(
    extract: DataFrame, columns: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Return only the keys and bins, in one pass over an extract that may contain duplicates."""
    checkpointed = checkpoint(
        drop_copies(_with_values(extract, columns).select(*KEYS, VALUES))
    )
    return _values_to_bins(
        checkpointed, checkpointed, [name + PERCENTILE_SUFFIX for name in columns], bins
    )


def monthly_percent_ranks(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the keys and ``<column>_rank``, each value's ``percent_rank`` within its month."""
    cells = unpivot_to_cells(snapshots, KEYS, _sort_keys(snapshots, columns))
    ranked = Ranking.of(cells, [MONTH, COLUMN_INDEX], SortOrder(VALUE)).tied_positions()
    percent_rank = F.col(POSITION) / F.greatest(F.col(GROUP_ROWS) - 1, F.lit(1))
    return ranked.groupBy(*KEYS).agg(
        *(
            F.max(F.when(F.col(COLUMN_INDEX) == index, percent_rank)).alias(
                f"{name}_rank"
            )
            for index, name in enumerate(columns)
        )
    )


def _sort_keys(snapshots: DataFrame, columns: Sequence[str]) -> list[str]:
    null_sentinel = literal(sys.float_info.max)
    return [
        f"coalesce({expr}, {null_sentinel})" for expr in numbers_sql(snapshots, columns)
    ]


def _with_values(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    return snapshots.withColumn(VALUES, array_of(_sort_keys(snapshots, columns)))


def _values_to_bins(
    df: DataFrame, checkpointed: DataFrame, names: Sequence[str], bins: int
) -> DataFrame:
    """Replace ``values`` with one bin column per name. ``checkpointed`` holds the same values."""
    # Collects one row per month, column and bin, regardless of the number of customers.
    boundaries = _find_bin_boundaries(checkpointed, len(names), bins).toArrow()
    # Use an Arrow UDF: searching SQL arrays runs in interpreted mode and was the main bottleneck.
    find_bins = F.arrow_udf(
        percentile_batches.bins_function(boundaries, len(names)), "array<int>"
    )
    return (
        df.withColumn(VALUES, find_bins(MONTH, CUSTOMER, VALUES))
        .selectExpr(
            "*", *(f"{quoted(VALUES)}[{i}] AS {quoted(n)}" for i, n in enumerate(names))
        )
        .drop(VALUES)
    )


def _find_bin_boundaries(df: DataFrame, column_count: int, bins: int) -> DataFrame:
    """Return the value and customer at which each bin starts, per month and column.

    The first pass computes slice sizes, and the second shuffles only the slices that contain a
    boundary. Both keep the values packed in arrays, since exploding them would cost far more than
    the comparisons.
    """
    cuts = ColumnSlicer.fit(df, column_count, at_least=_SLICES_PER_BIN * bins).cuts
    key_schema = "month long, column long"
    df = df.select(MONTH, F.col(CUSTOMER).cast("long"), VALUES)
    compute_slice_sizes = partial(percentile_batches.slice_sizes, cuts=cuts)
    # Collects only one row per month and column.
    boundary_slices = (
        df.mapInArrow(compute_slice_sizes, f"{key_schema}, sizes array<int>")
        .transform(_repartition_by_month_and_column)
        .mapInArrow(
            partial(percentile_batches.starting_slices, bins=bins),
            f"{key_schema}, slices array<long>, places array<long>",
        )
        .toArrow()
    )
    filter_cells = partial(
        percentile_batches.cells_in_slices, cuts=cuts, wanted=boundary_slices
    )
    return (
        df.mapInArrow(
            filter_cells, f"{key_schema}, {VALUES} array<double>, customers array<long>"
        )
        .transform(_repartition_by_month_and_column)
        .mapInArrow(
            partial(percentile_batches.starting_cells, wanted=boundary_slices),
            f"{key_schema}, {VALUE} double, customer long",
        )
    )


def _repartition_by_month_and_column(parts: DataFrame) -> DataFrame:
    return parts.repartition("month", "column").sortWithinPartitions("month", "column")
