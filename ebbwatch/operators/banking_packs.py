"""Feature packs that encode retail banking domain knowledge about customer churn."""

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import (
    sum_columns,
    flag,
    null_to_zero,
    ratio_if_positive,
)
from ebbwatch.functions.windows import customer_timeline, earlier, trailing_window
from ebbwatch.operators.columns import get_source_columns
from ebbwatch.operators.packs import PackInputs, Pack
from ebbwatch.operators.row_features import count_positive
from ebbwatch.schema import AGE, MONTH, TENURE

# Months of thirteen economic shocks, including elections, currency controls and the pandemic.
ECONOMIC_EVENTS = {
    "evento 01": 201908,
    "evento 02": 201908,
    "evento 03": 201909,
    "evento 04": 201910,
    "evento 05": 201910,
    "evento 06": 201912,
    "evento 07": 202003,
    "evento 08": 202004,
    "evento 09": 202008,
    "evento 10": 202009,
    "evento 11": 202101,
    "evento 12": 202103,
    "evento 13": 202108,
}

_CLOSING_CARD_STATUSES = (6, 7, 9)
_NEW_CUSTOMER_MONTHS = 12
_LARGE_BALANCE_DROP = -10_000
_SEVERE_ACTIVITY_DROP = -0.5
_ZERO_TOLERANCE = 1e-9


def volatility_pack(columns: Sequence[str], rows: int = 6) -> Pack:
    """Build a pack of rolling sample standard deviations over a customer's last ``rows`` rows."""
    if rows < 2:
        raise ValueError("A standard deviation needs a window of at least two rows.")

    def build_features(inputs: PackInputs) -> dict[str, Column]:
        return {
            f"fe_stddev_{rows}m_{name}": F.stddev_samp(inputs.column(name)).over(
                trailing_window(rows)
            )
            for name in columns
        }

    return Pack("rolling_volatility", build_features)


def event_pack(events: Mapping[str, int]) -> Pack:
    """Build a pack with one flag per event, set for snapshots in or after the event's month."""
    month_by_column = {
        f"fe_dummy_{_to_identifier(name)}": month for name, month in events.items()
    }
    if len({name.lower() for name in month_by_column}) < len(events):
        raise ValueError("Some event names are the same once they are cleaned.")

    def build_features(inputs: PackInputs) -> dict[str, Column]:
        return {
            name: flag(inputs.column(MONTH) >= month)
            for name, month in month_by_column.items()
        }

    return Pack("event_dummies", build_features, row_wise=True)


def _to_identifier(name: str) -> str:
    return re.sub(r"\W", "", re.sub(r"[ -]", "_", name)).strip("_")


def _delta_from_previous(value: Column) -> Column:
    """Return the change from the previous row, treating a missing previous value as 0."""
    return value - null_to_zero(earlier(value))


def _two_row_trend(value: Column) -> Column:
    """Return the average change per row since lag 2, or 0 unless the lag-2 value is positive."""
    lag_2 = earlier(value, 2)
    return F.when(lag_2 > 0, (value - lag_2) / 2).otherwise(0.0)


def _count_consecutive_declines(
    current: Column, lag_1: Column, lag_2: Column
) -> Column:
    return F.when(current < lag_1, 1 + flag(lag_1 < lag_2)).otherwise(0)


def _digital_fx_shares(inputs: PackInputs) -> dict[str, Column]:
    digital_txns = inputs.total("chomebanking_transacciones", "cmobile_app_trx")
    teller_txns = inputs.total("ccajas_transacciones")
    dollar_balance = inputs.total("mcaja_ahorro_dolares")
    return {
        "fe_ratio_digitalizacion": F.try_divide(
            digital_txns, digital_txns + teller_txns
        ),
        "fe_fx_exposure": F.try_divide(
            dollar_balance, dollar_balance + inputs.total("mcaja_ahorro")
        ),
    }


def _card_activity_counts(inputs: PackInputs) -> dict[str, Column]:
    source_columns = get_source_columns(inputs.table)
    return {
        f"fe_count_prod_{brand}": count_positive(
            inputs.table, (name for name in source_columns if brand in name.lower())
        )
        for brand in ("visa", "master")
    }


def _profitability_trend(inputs: PackInputs) -> dict[str, Column]:
    profit = inputs.total("mrentabilidad")
    trailing_mean = F.avg(profit).over(customer_timeline().rowsBetween(-6, -1))
    profit_by_lag = [profit, *(earlier(profit, lag) for lag in range(1, 5))]
    return {
        "fe_delta_rentabilidad": profit - earlier(profit),
        "fe_ratio_rentab_vs_prom": F.when(
            F.abs(trailing_mean) > _ZERO_TOLERANCE, F.try_divide(profit, trailing_mean)
        ),
        "fe_slope_rentab_3m": F.regr_slope(profit, inputs.column(MONTH)).over(
            trailing_window(3)
        ),
        "fe_meses_caida_rentab": sum_columns(
            flag(curr < prev) for curr, prev in pairwise(profit_by_lag)
        ),
    }


def _engagement_activity(inputs: PackInputs) -> dict[str, Column]:
    digital_txns = inputs.total("cmobile_app_trx", "chomebanking_transacciones").cast(
        "double"
    )
    total_txns = (
        digital_txns + inputs.total("ccajas_transacciones") + inputs.total("catm_trx")
    )
    return {
        "fe_total_trx_voluntarias": total_txns,
        "fe_ratio_engagement_digital": F.try_divide(digital_txns, total_txns),
        "fe_delta_active_quarter": total_txns - earlier(total_txns, 3),
        "fe_pct_cambio_trx": F.try_divide(
            total_txns - earlier(total_txns), earlier(total_txns)
        ),
    }


def _product_portfolio(inputs: PackInputs) -> dict[str, Column]:
    product_count = inputs.column("cproductos").cast("long")
    lag_1, lag_2 = (
        F.coalesce(earlier(product_count, lag), product_count) for lag in (1, 2)
    )
    mortgages = inputs.total("cprestamos_hipotecarios")
    investments = inputs.total("cinversion1", "cinversion2")
    credit_products = (
        inputs.total("cprestamos_personales", "cprestamos_prendarios") + mortgages
    )
    savings_products = inputs.total("cplazo_fijo") + investments
    basic_product_columns = (
        "ccuenta_corriente",
        "ccaja_ahorro",
        "ctarjeta_visa",
        "ctarjeta_master",
    )
    max_count_per_type = F.greatest(
        *map(inputs.column, basic_product_columns), F.lit(1)
    )
    max_anchor_count = F.greatest(mortgages, inputs.total("cpayroll_trx"), investments)
    return {
        "delta_productos": product_count - lag_1,
        "total_productos_credito": credit_products,
        "total_productos_ahorro": savings_products,
        "ratio_productos_credito_vs_ahorro": ratio_if_positive(
            credit_products, savings_products
        ),
        "tiene_productos_ancla": flag(max_anchor_count > 0),
        "meses_perdiendo_productos": _count_consecutive_declines(
            product_count, lag_1, lag_2
        ),
        "diversificacion_productos": product_count / max_count_per_type,
    }


def _credit_card_health(inputs: PackInputs) -> dict[str, Column]:
    def sum_across_cards(field: str) -> Column:
        return inputs.total(f"visa_{field}", f"master_{field}")

    def any_card_matches(field: str, *values: int) -> Column:
        visa = inputs.column(f"visa_{field}")
        master = inputs.column(f"master_{field}")
        return flag(visa.isin(*values) | master.isin(*values))

    credit_limit = sum_across_cards("mlimitecompra")
    card_spend = sum_across_cards("mconsumototal")
    return {
        "limite_compra_total": credit_limit,
        "consumo_tarjetas_total": card_spend,
        "utilizacion_limite_total": null_to_zero(
            ratio_if_positive(card_spend, credit_limit)
        ),
        "delta_consumo_tarjetas": _delta_from_previous(card_spend),
        "ratio_pago_vs_consumo": ratio_if_positive(
            sum_across_cards("mpagado"), card_spend
        ),
        "tiene_mora_tarjetas": any_card_matches("delinquency", 1),
        "tarjeta_en_cierre": any_card_matches("status", *_CLOSING_CARD_STATUSES),
        "tendencia_consumo_tarjetas_3m": _two_row_trend(card_spend),
    }


def _fund_flows(inputs: PackInputs) -> dict[str, Column]:
    main_balance = inputs.total("mcuenta_corriente", "mcaja_ahorro")
    peso_balance = main_balance + inputs.total("mcaja_ahorro_adicional")
    total_balance = peso_balance + inputs.total("mcaja_ahorro_dolares")
    transfers_in = inputs.total("mtransferencias_recibidas")
    transfers_out = inputs.total("mtransferencias_emitidas")
    withdrawals = inputs.total("mextraccion_autoservicio")
    deposits = inputs.total("mcheques_depositados", "mpayroll")
    return {
        "saldo_total_cuentas": total_balance,
        "balance_neto_transferencias": transfers_in - transfers_out,
        "ratio_transferencias_emitidas_vs_recibidas": ratio_if_positive(
            transfers_out, transfers_in
        ),
        "ratio_extracciones_vs_depositos": ratio_if_positive(withdrawals, deposits),
        "delta_saldo_total": _delta_from_previous(peso_balance),
        "tendencia_saldo_3m": _two_row_trend(main_balance),
        "meses_consecutivos_caida_saldo": _count_consecutive_declines(
            total_balance, earlier(total_balance), earlier(total_balance, 2)
        ),
    }


def _vip_satisfaction(inputs: PackInputs) -> dict[str, Column]:
    vip_status = inputs.column("cliente_vip").cast("long")
    fees = inputs.total("mcomisiones")
    discounts = inputs.total(
        "mcajeros_propios_descuentos",
        "mtarjeta_visa_descuentos",
        "mtarjeta_master_descuentos",
    )
    return {
        "delta_status_vip": vip_status - F.coalesce(earlier(vip_status), vip_status),
        "ratio_comisiones_vs_rentabilidad": ratio_if_positive(
            fees, inputs.total("mrentabilidad")
        ),
        "descuentos_totales": discounts,
        "delta_descuentos_totales": _delta_from_previous(discounts),
        "ratio_descuentos_vs_comisiones": ratio_if_positive(discounts, fees),
        "delta_comisiones_mantenimiento": _delta_from_previous(
            inputs.total("mcomisiones_mantenimiento")
        ),
        "uso_servicios_premium": inputs.total(
            "cforex",
            "ccaja_seguridad",
            "cseguro_vida",
            "cseguro_auto",
            "cseguro_vivienda",
        ),
    }


def _payroll_stability(inputs: PackInputs) -> dict[str, Column]:
    primary_txns = inputs.total("cpayroll_trx")
    secondary_txns = inputs.total("cpayroll2_trx")
    payroll_txns = primary_txns + secondary_txns
    tenure = inputs.total(TENURE)
    direct_debits = inputs.total(
        "ccuenta_debitos_automaticos",
        "ctarjeta_visa_debitos_automaticos",
        "ctarjeta_master_debitos_automaticos",
    )
    return {
        "tiene_acreditacion_sueldo": flag((primary_txns > 0) | (secondary_txns > 0)),
        "delta_transacciones_payroll": _delta_from_previous(payroll_txns),
        "perdio_acreditacion_sueldo": flag(
            (payroll_txns == 0) & (earlier(payroll_txns) > 0)
        ),
        "ratio_edad_vs_antiguedad": ratio_if_positive(inputs.total(AGE), tenure),
        "delta_monto_payroll": _delta_from_previous(
            inputs.total("mpayroll", "mpayroll2")
        ),
        "total_debitos_automaticos": direct_debits,
        "delta_debitos_automaticos": _delta_from_previous(direct_debits),
        "cliente_nuevo_premium": flag(tenure <= _NEW_CUSTOMER_MONTHS),
    }


def _abandonment_signals(inputs: PackInputs) -> dict[str, Column]:
    lost_products = inputs.column("delta_productos") < 0
    balance_change = inputs.column("delta_saldo_total")
    is_delinquent = inputs.column("tiene_mora_tarjetas") == 1
    card_closing = inputs.column("tarjeta_en_cierre") == 1
    lost_payroll = inputs.column("perdio_acreditacion_sueldo") == 1
    lost_vip = inputs.column("delta_status_vip") < 0
    has_activity_drop = inputs.column("fe_pct_cambio_trx") < _SEVERE_ACTIVITY_DROP

    # Churn signals and their weights in the abandonment score.
    weighted_signals = [
        (lost_products, 1),
        (inputs.column("meses_perdiendo_productos") == 2, 2),
        (balance_change < _LARGE_BALANCE_DROP, 2),
        (inputs.column("meses_consecutivos_caida_saldo") == 2, 1),
        (is_delinquent, 2),
        (card_closing, 3),
        (lost_payroll, 3),
        (lost_vip, 2),
        (inputs.column("delta_debitos_automaticos") < 0, 1),
        (has_activity_drop, 2),
    ]
    risk_signals = (
        lost_products,
        balance_change < 0,
        is_delinquent,
        card_closing,
        lost_payroll,
        lost_vip,
    )
    lost_main_product = lost_payroll
    for product_count in map(
        inputs.total, ("ctarjeta_visa", "ctarjeta_master", "ccuenta_corriente")
    ):
        lost_main_product |= (product_count == 0) & (earlier(product_count) > 0)
    return {
        "score_senales_abandono": sum_columns(
            flag(signal) * weight for signal, weight in weighted_signals
        ),
        "tiene_multiples_senales_abandono": flag(
            sum_columns(map(flag, risk_signals)) >= 3
        ),
        "perdio_producto_principal": flag(lost_main_product),
        "caida_actividad_severa": flag(has_activity_drop),
    }


DIGITAL_FX_SHARES = Pack("digital_fx_shares", _digital_fx_shares, row_wise=True)
ROLLING_VOLATILITY = volatility_pack(
    ("mpasivos_margen", "mcaja_ahorro", "mcuentas_saldo", "ctarjeta_debito")
)
EVENT_DUMMIES = event_pack(ECONOMIC_EVENTS)
CARD_ACTIVITY_COUNTS = Pack(
    "card_activity_counts", _card_activity_counts, row_wise=True
)
PROFITABILITY_TREND = Pack("profitability_trend", _profitability_trend)
ENGAGEMENT_ACTIVITY = Pack("engagement_activity", _engagement_activity)
PRODUCT_PORTFOLIO = Pack("product_portfolio", _product_portfolio)
CREDIT_CARD_HEALTH = Pack("credit_card_health", _credit_card_health)
FUND_FLOWS = Pack("fund_flows", _fund_flows)
VIP_SATISFACTION = Pack("vip_satisfaction", _vip_satisfaction)
PAYROLL_STABILITY = Pack("payroll_stability", _payroll_stability)
ABANDONMENT_SIGNALS = Pack(
    "abandonment_signals",
    _abandonment_signals,
    needs=(
        ENGAGEMENT_ACTIVITY,
        PRODUCT_PORTFOLIO,
        CREDIT_CARD_HEALTH,
        FUND_FLOWS,
        VIP_SATISFACTION,
        PAYROLL_STABILITY,
    ),
)

ALL_PACKS = (
    DIGITAL_FX_SHARES,
    ROLLING_VOLATILITY,
    EVENT_DUMMIES,
    CARD_ACTIVITY_COUNTS,
    PROFITABILITY_TREND,
    *ABANDONMENT_SIGNALS.needs,
    ABANDONMENT_SIGNALS,
)
