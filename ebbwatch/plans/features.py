"""Jobs that compute one feature family each, for every customer and month."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import cleaning, columns, history, percentiles, row_features
from ebbwatch.schema import KEYS, TEXT_NUMBER_COLUMNS
from ebbwatch.sources.store import OutputStore
from ebbwatch.sources.tables import read_extract, read_snapshots

# The main input columns for lag, rolling and lifetime features.
HISTORY_COLUMNS = (
    "mrentabilidad",
    "mcuentas_saldo",
    "ctrx_quarter",
    "visa_mconsumototal",
    "cmobile_app_trx",
)
RANK_COLUMNS = ("mcuentas_saldo", "mrentabilidad", "visa_mconsumototal")

# Months with known bad source data, by column.
FAULTY_COLUMN_MONTHS = {
    "mrentabilidad": (202105, 202106),
    "mcomisiones": (201905, 201910, 202006),
    "ctrx_quarter": (202006,),
}

_REPAIR_DROP_RULES = {
    "corrected": columns.DropRule(replaced_by=(columns.CORRECTED_SUFFIX,)),
    "originals": columns.DropRule(parts=(columns.CORRECTED_SUFFIX,)),
}


def row_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar month, tenure-adjusted quarterly transactions and salary-to-age ratio."""
    return _apply_row_wise_step(row_features.with_basics, spark, data_dir)


def product_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products and services in use in each of the eight product groups."""
    return _apply_row_wise_step(row_features.with_product_counts, spark, data_dir)


def income_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly income, expenses and their ratio."""
    return _apply_row_wise_step(row_features.with_income_expense, spark, data_dir)


def amount_count_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount per transaction or product for each amount/count column pair."""
    return _apply_row_wise_step(row_features.with_amount_ratios, spark, data_dir)


def per_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide every amount column, except the credit card fields, by the customer's age."""

    def add_per_age_features(snapshots: DataFrame) -> DataFrame:
        amount_cols = [
            name for name in snapshots.columns if columns.get_column_family(name) == "m"
        ]
        return row_features.with_per_age(snapshots, amount_cols)

    return _apply_row_wise_step(add_per_age_features, spark, data_dir)


def lags_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and deltas of the history columns at offsets of 1, 2, 3, 6 and 12 snapshots."""
    offsets = history.STANDARD_LAGS
    return _history(
        spark,
        data_dir,
        history.build_history_features(HISTORY_COLUMNS, offsets, offsets),
    )


def rolling_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope of each history column against tenure over a seven-snapshot window."""
    return _history(
        spark,
        data_dir,
        history.build_history_features(HISTORY_COLUMNS, rolling=["slope"]),
    )


def rolling_max_min_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max, min and mean of each history column over a seven-snapshot window."""
    features = history.build_history_features(
        HISTORY_COLUMNS, rolling=["max", "min", "mean"]
    )
    return _history(spark, data_dir, features)


def lifetime_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max and min of each history column over all of a customer's snapshots."""
    deduplicated_df = cleaning.deduplicate_customer_histories(
        read_extract(spark, data_dir), HISTORY_COLUMNS
    )
    return _select_keys_and_new_columns(
        deduplicated_df,
        history.with_lifetime_extremes(deduplicated_df, HISTORY_COLUMNS),
    )


def percentile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket every amount column into twenty equal-frequency bins per month."""
    extract = read_extract(spark, data_dir)
    return percentiles.monthly_percentile_bins(
        extract, columns.get_monetary_columns(extract)
    )


def percent_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percent ranks (0 to 1) of balance, profit and card spending within each month."""
    return percentiles.monthly_percent_ranks(
        read_snapshots(spark, data_dir), RANK_COLUMNS
    )


def text_number_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric columns that arrive as strings to non-null doubles."""
    snapshots = read_snapshots(spark, data_dir)
    present_cols = (name for name in TEXT_NUMBER_COLUMNS if name in snapshots.columns)
    return cleaning.coerce_text_numbers(snapshots).select(*KEYS, *present_cols)


def broken_month_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep: Literal["corrected", "originals"] = "corrected",
) -> DataFrame:
    """Impute known faulty months with the mean of the adjacent snapshots.

    Returns the corrected columns. The full table is written with either the corrected or the
    original columns, depending on ``keep``.
    """
    store = OutputStore.open(spark, output_dir, "repaired")
    repaired = cleaning.impute_faulty_months(
        read_snapshots(spark, data_dir), FAULTY_COLUMN_MONTHS
    )
    store.write_snapshots("repaired", _REPAIR_DROP_RULES[keep].apply(repaired))
    source = store.read("repaired") if keep == "corrected" else repaired
    return source.select(
        *KEYS, *(name + columns.CORRECTED_SUFFIX for name in FAULTY_COLUMN_MONTHS)
    )


def _history(
    spark: SparkSession, data_dir: str, features: Sequence[history.HistoryFeature]
) -> DataFrame:
    deduplicated_df = cleaning.deduplicate_customer_histories(
        read_extract(spark, data_dir), history.get_input_columns(features)
    )
    return _select_keys_and_new_columns(
        deduplicated_df, history.with_history(deduplicated_df, features)
    )


def _apply_row_wise_step(
    step: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Apply the step before deduplicating, so that only the keys and new columns are shuffled."""
    extract = read_extract(spark, data_dir)
    return cleaning.drop_copies(_select_keys_and_new_columns(extract, step(extract)))


def _select_keys_and_new_columns(
    input_df: DataFrame, output_df: DataFrame
) -> DataFrame:
    return output_df.select(
        *KEYS, *columns.get_missing_columns(input_df, output_df.columns)
    )
