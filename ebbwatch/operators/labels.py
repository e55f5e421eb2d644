"""Churn labels.

A snapshot is labelled by the number of later months the customer appears in, ignoring gaps: zero
is ``BAJA+1``, one is ``BAJA+2`` and more is ``Continua``. The label is null when the data ends
before the outcome is known.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.campaign import PREDICTION_MONTH
from ebbwatch.execution import broadcast_if_small, checkpoint, fits_broadcast
from ebbwatch.functions.months import month_index, shift_month
from ebbwatch.functions.numbers import sum_columns, flag
from ebbwatch.functions.sql import quoted
from ebbwatch.functions.windows import customer_timeline
from ebbwatch.operators.cleaning import drop_copies, require_same_schema, join_snapshots
from ebbwatch.schema import (
    CUSTOMER,
    KEYS,
    LABEL,
    LABEL_COLUMNS,
    CHURN_IN_TWO_MONTHS,
    CHURN_NEXT_MONTH,
    MONTH,
    RETAINED,
    TARGET_ANY_CHURN,
    TARGET_CHURN_IN_TWO_MONTHS,
    WEIGHT,
)

LATER_MONTHS = "later_months"
CHANGE_TYPE = "cambio"
PREVIOUS_LABEL = "clase_antes"

# Churner sample weights encode the class, but are too close to 1 to affect training.
CHURN_WEIGHTS = {CHURN_NEXT_MONTH: 1.00001, CHURN_IN_TWO_MONTHS: 1.00002}

_CLASSES = {
    "baja_1": CHURN_NEXT_MONTH,
    "baja_2": CHURN_IN_TWO_MONTHS,
    "continua": RETAINED,
}


def churn_label(later_months: Column, last_month: int) -> Column:
    """Derive the label from a row's count of later months, for data ending at ``last_month``."""
    month = F.col(MONTH)
    return (
        F.when(month >= last_month, None)
        .when(later_months == 0, CHURN_NEXT_MONTH)
        .when(month == shift_month(last_month, -1), None)
        .when(later_months == 1, CHURN_IN_TWO_MONTHS)
        .otherwise(RETAINED)
    )


def is_churner(include_next_month: bool = True) -> Column:
    """Return whether the label is ``BAJA+2`` or, with ``include_next_month``, ``BAJA+1``."""
    return F.col(LABEL).isin(
        CHURN_IN_TWO_MONTHS, *([CHURN_NEXT_MONTH] if include_next_month else [])
    )


def count_later_months(
    snapshots: DataFrame, months: Iterable[int] | None = None
) -> DataFrame:
    """Compute ``later_months`` for each distinct customer-month, optionally only for ``months``.

    Only the key columns are read. Partial aggregation removes duplicates before the single
    shuffle, and each customer's collected set is bounded by the number of calendar months.
    """
    month_filter = F.lit(True)
    if months is not None:
        months = list(months)
        month_filter = F.col(MONTH).isin(months)
        snapshots = snapshots.filter(F.col(MONTH) >= min(months, default=0))
    return (
        snapshots.groupBy(CUSTOMER)
        .agg(F.sort_array(F.collect_set(MONTH), asc=False).alias("newest_first"))
        .select(CUSTOMER, F.posexplode("newest_first").alias(LATER_MONTHS, MONTH))
        .filter(month_filter)
    )


def label_keys(
    snapshots: DataFrame,
    months: Iterable[int] | None = None,
    last_month: int = PREDICTION_MONTH,
) -> DataFrame:
    """Return the label of each distinct customer-month, optionally only for ``months``."""
    label = churn_label(F.col(LATER_MONTHS), last_month)
    return count_later_months(snapshots, months).select(*KEYS, label.alias(LABEL))


def with_label(snapshots: DataFrame, last_month: int = PREDICTION_MONTH) -> DataFrame:
    """Label complete customer histories. Rows of the same customer-month get the same label."""
    newest_first = Window.partitionBy(CUSTOMER).orderBy(F.desc(MONTH))
    later_months = F.dense_rank().over(newest_first) - 1
    return snapshots.withColumn(LABEL, churn_label(later_months, last_month))


def get_labelled_snapshots(
    extract: DataFrame, months: Sequence[int], predicate: Column | None = None
) -> DataFrame:
    """Return the deduplicated, labelled snapshots of ``months`` that satisfy ``predicate``.

    ``predicate`` may reference the keys and the label. It is applied before any other column is
    shuffled, provided that either the churner keys or the filtered keys fit in a broadcast.
    """
    predicate = F.lit(True) if predicate is None else predicate
    later_months = F.col(LATER_MONTHS)
    churners = checkpoint(count_later_months(extract, months).filter(later_months < 2))
    if not fits_broadcast(churners):
        return join_snapshots(
            label_keys(extract, months).filter(predicate), extract, months
        )
    snapshots = extract.filter(
        F.col(MONTH).isin(list(months)) & F.col(CUSTOMER).isNotNull()
    )
    snapshots = snapshots.join(F.broadcast(churners), list(KEYS), "left")
    label = churn_label(F.coalesce(later_months, F.lit(2)), PREDICTION_MONTH)
    return drop_copies(
        snapshots.withColumn(LABEL, label).drop(LATER_MONTHS).filter(predicate)
    )


def with_targets(labelled: DataFrame) -> DataFrame:
    """Add the sample weight and the two binary targets.

    ``clase_binaria`` is 1 for every label except ``Continua``, including null labels.
    ``clase_binaria_2`` is 1 only for ``BAJA+2``.
    """
    label = F.col(LABEL)
    weights = (F.when(label == name, weight) for name, weight in CHURN_WEIGHTS.items())
    return labelled.withColumns(
        {
            WEIGHT: F.coalesce(*weights, F.lit(1.0)),
            TARGET_ANY_CHURN: 1 - flag(label == RETAINED),
            TARGET_CHURN_IN_TWO_MONTHS: flag(label == CHURN_IN_TWO_MONTHS),
        }
    )


def count_rows_by_class(labelled: DataFrame, group_column: str) -> DataFrame:
    """Count each group's total rows (``filas``), rows per label, and unlabelled rows."""
    return labelled.groupBy(group_column).agg(
        F.count("*").alias("filas"), *_class_counts()
    )


def count_labels(labelled: DataFrame) -> DataFrame:
    """Count rows by label, weight and target, with label shares, monthly and overall (month 0)."""
    weight = F.col(WEIGHT)
    conditions = {
        "peso_baja_1": weight == CHURN_WEIGHTS[CHURN_NEXT_MONTH],
        "peso_baja_2": weight == CHURN_WEIGHTS[CHURN_IN_TWO_MONTHS],
        "peso_uno": weight == 1,
        "binaria_0": F.col(TARGET_ANY_CHURN) == 0,
        "binaria_1": F.col(TARGET_ANY_CHURN) == 1,
        "binaria_2_0": F.col(TARGET_CHURN_IN_TWO_MONTHS) == 0,
        "binaria_2_1": F.col(TARGET_CHURN_IN_TWO_MONTHS) == 1,
    }
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    monthly = checkpoint(labelled.groupBy(MONTH).agg(*_class_counts(), *counts))
    sums = (F.coalesce(F.sum(name), F.lit(0)) for name in monthly.columns[1:])
    labelled_count = sum_columns(map(F.col, _CLASSES))
    shares = {f"share_{name}": F.try_divide(name, labelled_count) for name in _CLASSES}
    return monthly.union(monthly.select(F.lit(0), *sums)).withColumns(shares)


def get_last_month(snapshots: DataFrame) -> int | None:
    """Return the latest month, or ``None`` if the DataFrame is empty."""
    return snapshots.agg(F.max(MONTH)).first()[0]


def with_calendar_label(snapshots: DataFrame, last_month: int | None) -> DataFrame:
    """Label by presence in the next two calendar months, treating a missing month as churn."""
    remaining_months = _months_until(F.lit(last_month).cast("int"))
    months_to_next, months_to_second = (
        _months_until(_lead_month(offset)) for offset in (1, 2)
    )
    label = (
        F.when(remaining_months < 1, None)
        .when(~months_to_next.eqNullSafe(1), CHURN_NEXT_MONTH)
        .when(remaining_months < 2, None)
        .when(~months_to_second.eqNullSafe(2), CHURN_IN_TWO_MONTHS)
        .otherwise(RETAINED)
    )
    return snapshots.withColumn(LABEL, label)


def find_gaps(snapshots: DataFrame) -> DataFrame:
    """Return the customer-months followed by churn or by a gap in the next two months."""
    next_month = F.col("foto_mes_1")
    second_month = F.col("foto_mes_2")
    last_month = snapshots.agg(F.max(MONTH)).scalar()
    gap_type = (
        F.when(next_month.isNull() & (F.col(MONTH) < last_month), "left")
        .when(_months_until(next_month) != 1, "gap_next")
        .when(_months_until(second_month) != 2, "gap_after_next")
    )
    return (
        count_later_months(snapshots)
        .select(
            *KEYS,
            _lead_month(1).alias("foto_mes_1"),
            _lead_month(2).alias("foto_mes_2"),
        )
        .withColumn("hallazgo", gap_type)
        .dropna(subset="hallazgo")
    )


def compute_upsert_changes(
    existing: DataFrame, updates: DataFrame, last_month: int = PREDICTION_MONTH
) -> DataFrame:
    """Return the new state of the rows changed by upserting an extract into a labelled table.

    ``cambio`` is ``inserted``, ``updated`` or ``relabelled``, and ``clase_antes`` is the previous
    label. Only the histories of the customers in ``updates`` are shuffled.
    """
    require_same_schema(existing.drop(*LABEL_COLUMNS), updates)
    row_struct = F.expr(f"struct({', '.join(map(quoted, updates.columns))})")
    customers = broadcast_if_small(updates.select(CUSTOMER).distinct())
    old_rows = existing.join(customers, CUSTOMER, "left_semi").select(
        *KEYS, row_struct.alias("old"), F.col(LABEL).alias(PREVIOUS_LABEL)
    )
    new_rows = drop_copies(updates).select(*KEYS, row_struct.alias("new"))
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNotNull() & ~new.eqNullSafe(old), "updated")
        .when(~F.col(LABEL).eqNullSafe(F.col(PREVIOUS_LABEL)), "relabelled")
    )
    changed_rows = (
        with_label(old_rows.join(new_rows, list(KEYS), "full"), last_month)
        .withColumns({CHANGE_TYPE: change_type, "cells": F.coalesce(new, old)})
        .dropna(subset=CHANGE_TYPE)
    )
    return with_targets(
        changed_rows.select(CHANGE_TYPE, PREVIOUS_LABEL, "cells.*", LABEL)
    )


def _class_counts() -> list[Column]:
    classes = {**_CLASSES, "sin_clase": None}
    label = F.col(LABEL)
    return [
        F.count_if(label.eqNullSafe(value)).alias(name)
        for name, value in classes.items()
    ]


def _lead_month(offset: int) -> Column:
    return F.lead(MONTH, offset).over(customer_timeline())


def _months_until(month: Column) -> Column:
    return month_index(month) - month_index(F.col(MONTH))
