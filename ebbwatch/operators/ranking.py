"""Exact positions and running totals within groups of any size.

A window partitioned by month or model would sort all of its customers in one task. Instead, the
sort order is range-partitioned into slices of roughly equal size. Each slice is sorted separately
and offset by the totals of the preceding slices. Those totals come from a map-side aggregation, so
a caller that needs only some positions can prune the other slices before the shuffle.

A row's slice depends only on its values. The slice boundaries affect load balancing but never the
result, and recomputed tasks are deterministic.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.execution import broadcast_if_small, checkpoint, fits_broadcast
from ebbwatch.functions.sql import literal_array
from ebbwatch.schema import CUSTOMER, POSITION, SCORE
from ebbwatch.session import parallelism

SLICE = "slice"
SLICE_ROWS = "slice_rows"
ROWS_BEFORE = "rows_before"
SLICE_TOTAL = "slice_total"
TOTAL_BEFORE = "total_before"
GROUP_ROWS = "group_rows"
RUNNING_TOTAL = "running_total"

_MIN_SLICES = 64
_MAX_SLICES = 4096
_TASK_ROWS_PER_SLICE = 256
_SAMPLES_PER_SLICE = 100
# Slice ID = value band * _BAND_STEP + tie-break bucket (nonzero only for skewed keys).
_BAND_STEP = 2**20


@dataclass(frozen=True)
class SortOrder:
    """A sort order on a non-null numeric column, with an ascending numeric tie-breaker."""

    value: str
    descending: bool = False
    tie_break: str = CUSTOMER

    def key(self) -> Column:
        """Return an ascending sort key as a double. Adding to 0.0 also normalizes -0.0 to 0.0."""
        return 0.0 - F.col(self.value) if self.descending else 0.0 + F.col(self.value)

    def by_value(self) -> Column:
        """Return the sort expression for the value column."""
        return F.desc(self.value) if self.descending else F.asc(self.value)


SCORE_DESCENDING = SortOrder(SCORE, descending=True)


class Slicing(Protocol):
    """A strategy for assigning ``slice`` IDs that are non-decreasing along a sort order."""

    order: SortOrder

    def assign(self, rows: DataFrame) -> DataFrame:
        """Return the rows to rank with a ``slice`` column added."""


@dataclass(frozen=True)
class Slicer:
    """Range boundaries that divide a sort order into slices.

    ``crowded`` lists the skewed keys, which have more rows than a slice should hold. Each gets its
    own value band, which ``tie_cuts`` subdivides along the tie-break column.
    """

    order: SortOrder
    cuts: Sequence[float]
    crowded: Sequence[float] = ()
    tie_cuts: Sequence[float] = ()

    @classmethod
    def fit(
        cls, rows: DataFrame, order: SortOrder, at_least: int = _MIN_SLICES
    ) -> Self:
        """Estimate boundaries from materialized rows distributed like those to be ranked.

        As in Spark's range partitioning, a sample is sufficient: all rows are ranked regardless.
        """
        row_count = rows.count()
        num_slices = compute_slice_count(rows.sparkSession, row_count, at_least)
        sample_df = rows.sample(
            min(_SAMPLES_PER_SLICE * num_slices / max(row_count, 1), 1.0), seed=0
        )
        quantiles = literal_array(i / num_slices for i in range(1, num_slices))
        cuts, tie_cuts = sample_df.select(
            F.percentile_approx(order.key(), quantiles, 4 * num_slices),
            F.percentile_approx(
                F.col(order.tie_break).cast("double"), quantiles, 4 * num_slices
            ),
        ).first()
        skewed_keys = [cut for cut, count in Counter(cuts).items() if count > 1]
        return cls(order, cuts or (), skewed_keys, tie_cuts or ())

    @classmethod
    def uniform(cls, customers: DataFrame, random_col: str) -> Self:
        """Build evenly spaced boundaries for uniform random values in [0, 1).

        Assumes ``customers`` is materialized and each customer has one or more values.
        """
        num_slices = compute_slice_count(
            customers.sparkSession, customers.count(), _MIN_SLICES
        )
        return cls(
            SortOrder(random_col), [i / num_slices for i in range(1, num_slices)]
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a ``slice`` ID that is non-decreasing along the sort order."""
        skew_upper_bounds = [math.nextafter(key, math.inf) for key in self.crowded]
        rows = rows.withColumn("_key", self.order.key())
        rows = _bucketize(rows, "_key", "_band", [*self.cuts, *skew_upper_bounds])
        slice_id = F.col("_band") * _BAND_STEP
        if self.crowded:
            rows = _bucketize(rows, self.order.tie_break, "_part", self.tie_cuts)
            slice_id += F.when(
                F.col("_key").isin(*self.crowded), F.col("_part")
            ).otherwise(0)
        # Spark would compute a nullable join key twice, the second time to filter out nulls.
        slice_id = F.coalesce(slice_id.cast("long"), F.lit(0))
        return rows.withColumn(SLICE, slice_id).drop("_key", "_band", "_part")


class Ranking:
    """Assigns 0-based positions to the rows of each group according to a sort order.

    The input is scanned twice, so it should be materialized or cheap to derive from data that is.

    Args:
        rows: The DataFrame to rank.
        group_cols: Non-null grouping columns. Each group is ranked independently.
        slicer: The sort order and its slice boundaries.
        running: An integer column whose cumulative sum is added as ``running_total``.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        slicer: Slicing,
        running: str | None = None,
    ) -> None:
        self._groups = list(group_cols)
        self._slice_keys = [*group_cols, SLICE]
        self._order = slicer.order
        self._running = running
        self._sliced = slicer.assign(rows)

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group_cols: Sequence[str],
        order: SortOrder = SCORE_DESCENDING,
        running: str | None = None,
    ) -> Self:
        """Checkpoint the rows and build a ranking with slice boundaries fitted to them."""
        checkpointed_df = checkpoint(rows)
        return cls(
            checkpointed_df, group_cols, Slicer.fit(checkpointed_df, order), running
        )

    def slices(self) -> DataFrame:
        """Return one row per group and slice with its size, offsets and the group's row count."""
        group_window = Window.partitionBy(*self._groups)
        running_window = group_window.orderBy(SLICE).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        aggregations = [F.count("*").alias(SLICE_ROWS)]
        offsets = {
            ROWS_BEFORE: F.sum(SLICE_ROWS).over(running_window) - F.col(SLICE_ROWS),
            GROUP_ROWS: F.sum(SLICE_ROWS).over(group_window),
        }
        if self._running:
            aggregations.append(F.sum(self._running).alias(SLICE_TOTAL))
            offsets[TOTAL_BEFORE] = F.sum(SLICE_TOTAL).over(running_window) - F.col(
                SLICE_TOTAL
            )
        return (
            self._sliced.groupBy(*self._slice_keys)
            .agg(*aggregations)
            .withColumns(offsets)
        )

    def all_rows(self) -> DataFrame:
        """Return all rows with ``posicion``, slice statistics and optional ``running_total``."""
        return self._number(self._with_offsets(self.slices()))

    def rows_in(self, slices: DataFrame) -> DataFrame:
        """Like ``all_rows``, for a subset of ``slices()``. Other rows are not shuffled.

        If the subset is too large to broadcast, rows are still filtered before the shuffle by each
        group's minimum and maximum slice ID, which is equivalent for a contiguous subset.
        """
        slices = checkpoint(slices)
        if fits_broadcast(slices):
            return self._number(
                self._sliced.join(F.broadcast(slices), self._slice_keys)
            )
        bounds = F.min(SLICE).alias("_first"), F.max(SLICE).alias("_last")
        slice_ranges = broadcast_if_small(slices.groupBy(*self._groups).agg(*bounds))
        in_range = F.col(SLICE).between(F.col("_first"), F.col("_last"))
        pruned_df = (
            self._sliced.join(slice_ranges, self._groups)
            .filter(in_range)
            .drop("_first", "_last")
        )
        return self._number(
            pruned_df.join(slices.hint("shuffle_hash"), self._slice_keys)
        )

    def head(self, count: int) -> DataFrame:
        """Return the first ``count`` rows of each group."""
        leading_slices = self.slices().filter(F.col(ROWS_BEFORE) < count)
        return self.rows_in(leading_slices).filter(F.col(POSITION) < count)

    def at(self, positions: Column) -> DataFrame:
        """Return the rows at the given positions.

        ``positions`` is an array expression that may depend on the group and ``group_rows``.
        """
        offset = F.col(ROWS_BEFORE)
        size = F.col(SLICE_ROWS)
        slice_positions = F.filter(
            positions, lambda position: position.between(offset, offset + size - 1)
        )
        slices = (
            self.slices()
            .withColumn("_wanted", slice_positions)
            .filter(F.size("_wanted") > 0)
        )
        return self.rows_in(slices).filter(F.array_contains("_wanted", F.col(POSITION)))

    def tied_positions(self) -> DataFrame:
        """Like ``all_rows``, but tied rows share their lowest position, as with SQL ``RANK``."""
        band_window = Window.partitionBy(
            *self._groups, F.floor(F.col(SLICE) / _BAND_STEP)
        )
        slices = self.slices().withColumn(
            ROWS_BEFORE, F.min(ROWS_BEFORE).over(band_window)
        )
        rank_window = Window.partitionBy(*self._slice_keys).orderBy(
            self._order.by_value()
        )
        position = F.col(ROWS_BEFORE) + F.rank().over(rank_window) - 1
        return self._with_offsets(slices).withColumn(POSITION, position)

    def _with_offsets(self, slices: DataFrame) -> DataFrame:
        # The downstream window reuses this shuffle, and a hash join avoids an extra sort.
        return self._sliced.join(slices.hint("shuffle_hash"), self._slice_keys)

    def _number(self, rows: DataFrame) -> DataFrame:
        running_window = (
            Window.partitionBy(*self._slice_keys)
            .orderBy(self._order.by_value(), self._order.tie_break)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        window_cols = {
            POSITION: F.col(ROWS_BEFORE) + F.row_number().over(running_window) - 1
        }
        if self._running:
            window_cols[RUNNING_TOTAL] = F.col(TOTAL_BEFORE) + F.sum(
                self._running
            ).over(running_window)
        return rows.withColumns(window_cols)


def compute_slice_count(spark: SparkSession, rows: int, at_least: int) -> int:
    """Choose the number of slices for the given row count.

    More slices leave less to sort, provided each task emits far fewer totals than it reads rows.
    """
    return max(
        min(rows // (parallelism(spark) * _TASK_ROWS_PER_SLICE), _MAX_SLICES), at_least
    )


def _bucketize(
    rows: DataFrame, input_col: str, output_col: str, cuts: Iterable[float]
) -> DataFrame:
    splits = sorted({-math.inf, 0.0, *cuts, math.inf})
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(rows)
