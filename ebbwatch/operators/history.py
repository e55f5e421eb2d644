"""Features from a customer's earlier snapshots: lags, deltas and rolling statistics.

Lookbacks count rows, not calendar months, so they span gaps and dropped months. The input must
have one row per customer and month. String columns are parsed as numbers where possible.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ebbwatch.execution import repartition_for_sort, map_batches
from ebbwatch.functions.numbers import as_number, numbers_sql
from ebbwatch.functions.sql import quoted
from ebbwatch.functions.windows import customer_timeline
from ebbwatch.operators import history_batches
from ebbwatch.operators.columns import add_missing, get_missing_columns
from ebbwatch.schema import CUSTOMER, KEYS, MONTH, TENURE

STANDARD_LAGS = (1, 2, 3, 6, 12)
ROLLING_STATISTICS = ("slope", "max", "min", "mean")
ROLLING_LOOKBACK = 6

# Spark evaluates window expressions one at a time, row by row. Above roughly this many, vectorized
# arithmetic on Arrow batches is faster, and for thousands it is more than ten times as fast.
MAX_WINDOW_EXPRESSIONS = 64

_CUSTOMER_WINDOW_SQL = f"PARTITION BY {CUSTOMER} ORDER BY {MONTH}"
_WINDOW_SQL = {
    "lag": "lag({x}, {reach}) OVER ({timeline})",
    "delta": "{x} - lag({x}, {reach}) OVER ({timeline})",
    "slope": "regr_slope({x}, {tenure}) OVER ({timeline} ROWS {reach} PRECEDING)",
    "max": "max({x}) OVER ({timeline} ROWS {reach} PRECEDING)",
    "min": "min({x}) OVER ({timeline} ROWS {reach} PRECEDING)",
    "mean": "avg({x}) OVER ({timeline} ROWS {reach} PRECEDING)",
}


class HistoryFeature(NamedTuple):
    """A feature of ``column`` with a lookback of ``reach`` rows.

    ``lag`` is the value that many rows back and ``delta`` the change since then. ``max``, ``min``,
    ``mean`` and ``slope`` (least squares against tenure) aggregate the non-null values from that
    row through the current row.
    """

    column: str
    kind: str
    reach: int

    @property
    def name(self) -> str:
        """The feature's output column name."""
        suffix = (
            self.kind
            if self.kind in ROLLING_STATISTICS
            else f"{self.kind}_{self.reach}"
        )
        return f"{self.column}_{suffix}"


def build_history_features(
    columns: Iterable[str],
    lags: Sequence[int] = (),
    deltas: Sequence[int] = (),
    rolling: Sequence[str] = (),
    rolling_lookback: int = ROLLING_LOOKBACK,
) -> list[HistoryFeature]:
    """Build the requested lag, delta and rolling feature definitions for each column."""
    if unknown := set(rolling).difference(ROLLING_STATISTICS):
        raise ValueError(f"Unknown rolling statistics: {sorted(unknown)}")
    if min([*lags, *deltas, rolling_lookback]) < 1:
        raise ValueError("History features must look at least one row back.")
    specs = [
        *(("lag", offset) for offset in lags),
        *(("delta", offset) for offset in deltas),
        *((statistic, rolling_lookback) for statistic in rolling),
    ]
    return [
        HistoryFeature(column, kind, lookback)
        for column in columns
        for kind, lookback in specs
    ]


def get_input_columns(features: Sequence[HistoryFeature]) -> list[str]:
    """Return the columns the features require in addition to the keys."""
    regressors = (
        [TENURE] if any(feature.kind == "slope" for feature in features) else []
    )
    return list(dict.fromkeys([*regressors, *(feature.column for feature in features)]))


def with_history(
    snapshots: DataFrame,
    features: Sequence[HistoryFeature],
    row_filter: Column | None = None,
    max_window_expressions: int = MAX_WINDOW_EXPRESSIONS,
    drop_cols: Sequence[str] = (),
    is_sorted: bool = False,
) -> DataFrame:
    """Add the features missing from the table, using a single shuffle by customer.

    Rows that fail ``row_filter`` and the columns in ``drop_cols`` are used as history but excluded
    from the output. Set ``is_sorted`` if each customer's rows are already contiguous and ordered by
    month within one partition, to avoid shuffling and sorting a wide table.
    """
    row_filter = F.lit(True) if row_filter is None else row_filter
    by_name = {feature.name: feature for feature in features}
    missing = [by_name[name] for name in get_missing_columns(snapshots, by_name)]
    if len(missing) > max_window_expressions:
        return _with_history_via_batches(
            snapshots, missing, row_filter, drop_cols, is_sorted
        )
    return (
        (_with_history_via_windows(snapshots, missing) if missing else snapshots)
        .filter(row_filter)
        .drop(*drop_cols)
    )


def get_keys_within_lookback(
    extract: DataFrame, wanted: DataFrame, lookback: int
) -> DataFrame:
    """Return the extract's distinct keys in ``wanted`` or up to ``lookback`` rows before one."""
    lookahead_window = customer_timeline().rowsBetween(Window.currentRow, lookback)
    flagged_keys = wanted.select(*KEYS, F.lit(True).alias("_wanted"))
    keys = extract.select(*KEYS).distinct().join(flagged_keys, list(KEYS), "left")
    return (
        keys.withColumn("_wanted", F.max("_wanted").over(lookahead_window))
        .filter("_wanted")
        .select(*KEYS)
    )


def with_lifetime_extremes(snapshots: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``max_<column>`` and ``min_<column>``, computed over all of a customer's rows.

    These leak future data: they are descriptive only and must not be used as model features.
    """
    lifetime_window = Window.partitionBy(CUSTOMER)
    extremes = {}
    for name in columns:
        value = as_number(snapshots, name)
        extremes[f"max_{name}"] = F.max(value).over(lifetime_window)
        extremes[f"min_{name}"] = F.min(value).over(lifetime_window)
    return add_missing(snapshots, extremes)


def _with_double_columns(
    snapshots: DataFrame, columns: Iterable[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Append the columns cast to double. Return the DataFrame and a name-to-alias mapping."""
    aliases = {
        name: f"_number_{index}" for index, name in enumerate(dict.fromkeys(columns))
    }
    casts = zip(numbers_sql(snapshots, aliases), aliases.values(), strict=True)
    return (
        snapshots.selectExpr("*", *(f"{sql} AS {alias}" for sql, alias in casts)),
        aliases,
    )


def _with_history_via_windows(
    snapshots: DataFrame, features: Sequence[HistoryFeature]
) -> DataFrame:
    df, aliases = _with_double_columns(
        snapshots, (feature.column for feature in features)
    )

    def build_window_expr(feature: HistoryFeature) -> str:
        sql = _WINDOW_SQL[feature.kind].format(
            x=aliases[feature.column],
            reach=feature.reach,
            tenure=TENURE,
            timeline=_CUSTOMER_WINDOW_SQL,
        )
        return f"{sql} AS {quoted(feature.name)}"

    return df.selectExpr("*", *map(build_window_expr, features)).drop(*aliases.values())


def _with_history_via_batches(
    snapshots: DataFrame,
    features: Sequence[HistoryFeature],
    row_filter: Column,
    drop_cols: Sequence[str],
    is_sorted: bool,
) -> DataFrame:
    base_schema = snapshots.drop(*drop_cols).schema
    string_columns = {name for name, dtype in snapshots.dtypes if dtype == "string"}
    df, aliases = _with_double_columns(
        snapshots,
        (feature.column for feature in features if feature.column in string_columns),
    )
    append_features = partial(
        history_batches.append_history,
        features=[
            (aliases.get(column, column), kind, lookback)
            for column, kind, lookback in features
        ],
        names=[feature.name for feature in features],
        kept=base_schema.names,
        entity=CUSTOMER,
        axis=TENURE,
        wanted="_wanted",
    )
    feature_fields = [StructField(feature.name, DoubleType()) for feature in features]
    df = df.withColumn("_wanted", row_filter.eqNullSafe(True))
    if not is_sorted:
        df = repartition_for_sort(df, CUSTOMER).sortWithinPartitions(*KEYS)
    return map_batches(
        df, append_features, StructType([*base_schema.fields, *feature_fields])
    )
