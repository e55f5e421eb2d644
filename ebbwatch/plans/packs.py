"""Jobs that compute the banking feature packs, together or one at a time."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.execution import create_small_dataframe
from ebbwatch.operators import banking_packs
from ebbwatch.operators.packs import compute_pack_features, run_packs
from ebbwatch.operators.profiling import compute_column_checksums
from ebbwatch.schema import FEATURE
from ebbwatch.sources.store import OutputStore
from ebbwatch.sources.tables import read_extract, read_snapshots


def domain_packs_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all feature packs and write the enriched snapshots and a per-pack status report.

    Returns a checksum of each added column, with the name of its pack.
    """
    store = OutputStore.open(spark, output_dir, "enriched")
    enriched, outcomes = run_packs(
        read_snapshots(spark, data_dir), banking_packs.ALL_PACKS
    )
    store.write_snapshots("enriched", enriched)
    store.write_document(
        "pack_report", {"packs": [asdict(outcome) for outcome in outcomes]}
    )
    pack_by_feature = {
        name: outcome.pack for outcome in outcomes for name in outcome.added
    }
    packs_df = create_small_dataframe(
        spark, pack_by_feature.items(), f"{FEATURE} string, pack string"
    )
    return packs_df.join(
        compute_column_checksums(store.read("enriched"), list(pack_by_feature)), FEATURE
    )


def digital_fx_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of digital transactions and the share of savings held in dollars."""
    return compute_pack_features(
        read_extract(spark, data_dir), banking_packs.DIGITAL_FX_SHARES
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balance volatility over the last six snapshots."""
    return compute_pack_features(
        read_extract(spark, data_dir), banking_packs.ROLLING_VOLATILITY
    )


def event_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots taken in or after the month of each of thirteen economic events."""
    return compute_pack_features(
        read_extract(spark, data_dir), banking_packs.EVENT_DUMMIES
    )


def card_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields greater than 0 for each credit card brand."""
    return compute_pack_features(
        read_extract(spark, data_dir), banking_packs.CARD_ACTIVITY_COUNTS
    )


def profitability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profitability trends: delta, ratio to past values, slope and recent declines."""
    return compute_pack_features(
        read_extract(spark, data_dir), banking_packs.PROFITABILITY_TREND
    )


def engagement_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer-initiated transactions, their digital share and monthly/quarterly change."""
    return compute_pack_features(
        read_extract(spark, data_dir), banking_packs.ENGAGEMENT_ACTIVITY
    )


def product_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mix of credit, savings and anchor products, and product attrition indicators."""
    return compute_pack_features(
        read_extract(spark, data_dir), banking_packs.PRODUCT_PORTFOLIO
    )


def credit_card_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute limit, utilization, repayment, delinquency and closure across both credit cards."""
    return compute_pack_features(
        read_extract(spark, data_dir), banking_packs.CREDIT_CARD_HEALTH
    )


def fund_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outflow signals: balance, net transfers, withdrawals and balance decline streaks."""
    return compute_pack_features(
        read_extract(spark, data_dir), banking_packs.FUND_FLOWS
    )


def vip_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VIP status changes, and fees relative to discounts and premium services."""
    return compute_pack_features(
        read_extract(spark, data_dir), banking_packs.VIP_SATISFACTION
    )


def payroll_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention signals from the presence or loss of payroll deposits and direct debits."""
    return compute_pack_features(
        read_extract(spark, data_dir), banking_packs.PAYROLL_STABILITY
    )


def abandonment_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the other packs' churn signals into one weighted score and three alert flags."""
    return compute_pack_features(
        read_extract(spark, data_dir), banking_packs.ABANDONMENT_SIGNALS
    )
