"""Test pack and row features on two histories covering first rows, gaps, nulls and zero divisors."""

import statistics

import pytest

from ebbwatch.operators import row_features
from ebbwatch.operators.banking_packs import ALL_PACKS
from ebbwatch.operators.packs import run_packs
from ebbwatch.schema import KEYS
from ebbwatch.sources.tables import read_extract
from tests.builders import SNAPSHOT_ARROW_SCHEMA, write_rows

HISTORY = {
    "numero_de_cliente": [1, 1, 1, 1],
    "foto_mes": [202101, 202102, 202105, 202106],
    "cliente_edad": [40, 0, None, 50],
    "cliente_antiguedad": [1, 2, 3, 6],
    "ctrx_quarter": [10, 10, 10, None],
    "mpayroll": [400.0, 400.0, 400.0, 0.0],
    "mrentabilidad": [10.0, None, 30.0, 20.0],
    "mcuentas_saldo": [1.0, 3.0, None, 8.0],
    "chomebanking_transacciones": [0, 3, None, 1],
    "cmobile_app_trx": [None, " 1 ", "s/d", "2"],
    "ccajas_transacciones": [0, 4, 2, None],
    "catm_trx": [None, 2, 0, 0],
    "mcaja_ahorro": [0.0, 30.0, None, 5.0],
    "mcaja_ahorro_dolares": [None, 10.0, 7.0, 0.0],
    "ctarjeta_visa": [1, 1, 0, None],
    "visa_msaldototal": [5.0, -5.0, None, 2.0],
}
EXPECTED_FEATURES = {
    "mes": [1, 2, 5, 6],
    "ctrx_quarter_normalizado": [50, 20, 12, None],
    "mpayroll_sobre_edad": [10, None, None, 0],
    "fe_ratio_digitalizacion": [None, 0.5, 0, 1],
    "fe_fx_exposure": [None, 0.25, 1, 0],
    "fe_stddev_6m_mcuentas_saldo": [None, 2**0.5, 2**0.5, statistics.stdev([1, 3, 8])],
    "fe_dummy_evento_12": [0, 0, 1, 1],
    "fe_count_prod_visa": [2, 1, 0, 1],
    "fe_delta_rentabilidad": [None, -10, 30, -10],
    "fe_ratio_rentab_vs_prom": [None, 0, 6, 1.5],
    "fe_slope_rentab_3m": [None, -10, 80 / 13, 80 / 13],
    "fe_meses_caida_rentab": [0, 1, 1, 2],
    "fe_total_trx_voluntarias": [0, 10, 2, 3],
    "fe_ratio_engagement_digital": [None, 0.4, 0, 1],
    "fe_delta_active_quarter": [None, None, None, 3],
    "fe_pct_cambio_trx": [None, None, -0.8, 0.5],
}

CHURNING_HISTORY = {
    "numero_de_cliente": [2, 2, 2, 2],
    "foto_mes": [202011, 202012, 202102, 202103],
    "cliente_edad": [36, 36, None, 39],
    "cliente_antiguedad": [12, 0, None, 13],
    "cliente_vip": [1, 1, 0, None],
    "cproductos": [8, 6, 3, None],
    "cprestamos_personales": [2, 1, None, 0],
    "cprestamos_hipotecarios": [1, 0, 0, None],
    "cplazo_fijo": [1, 2, 0, None],
    "cinversion1": [1, None, 0, 0],
    "ccaja_ahorro": [4, 2, 0, None],
    "ctarjeta_master": [1, 1, 1, 0],
    "cpayroll_trx": [1, 1, 0, None],
    "cpayroll2_trx": [1, None, 0, 0],
    "mpayroll": [1000, 800, None, 0],
    "mpayroll2": [200, None, 0, 0],
    "visa_mlimitecompra": [600, 600, None, 0],
    "master_mlimitecompra": [400, None, 200, 0],
    "visa_mconsumototal": [300, 150, None, 0],
    "master_mconsumototal": [200, None, 100, None],
    "visa_mpagado": [250, 300, None, 10],
    "master_delinquency": [0, None, 1, 0],
    "visa_status": [0, None, 6, 9],
    "mcuenta_corriente": [20_000, 5000, None, -100],
    "mcaja_ahorro": [1000, 1000, 1000, None],
    "mcaja_ahorro_adicional": [100, None, 0, 0],
    "mcaja_ahorro_dolares": [50, 50, None, 0],
    "mtransferencias_recibidas": [200, 0, None, 50],
    "mtransferencias_emitidas": [100, 300, None, 200],
    "mextraccion_autoservicio": [500, 200, 70, None],
    "mcheques_depositados": [None, 200, 0, 0],
    "mrentabilidad": [100, -5, None, 40],
    "mcomisiones": [50, 20, 0, None],
    "mtarjeta_visa_descuentos": [20, 5, None, 0],
    "mcajeros_propios_descuentos": [5, None, 3, 0],
    "mcomisiones_mantenimiento": [10, None, 30, 30],
    "cforex": [2, None, 0, 0],
    "cseguro_vida": [1, 1, None, 0],
    "ccuenta_debitos_automaticos": [2, 1, 1, None],
    "ctarjeta_visa_debitos_automaticos": [1, None, 0, 0],
    "catm_trx": [10, 5, 1, 1],
}
EXPECTED_CHURNING_FEATURES = {
    "suma_de_cuentas_productos": [4, 3, 1, 0],
    "suma_de_master_visa_productos": [5, 3, 2, 1],
    "suma_de_servicios_productos": [4, 3, 2, 2],
    "suma_de_seguros_productos": [1, 1, 0, 0],
    "mcaja_ahorro_ccaja_ahorro_ratio": [250, 500, 0, None],
    "mcomisiones_sobre_edad": [50 / 36, 20 / 36, None, 0],
    "delta_productos": [0, -2, -3, None],
    "total_productos_credito": [3, 1, 0, 0],
    "total_productos_ahorro": [2, 2, 0, 0],
    "ratio_productos_credito_vs_ahorro": [1.5, 0.5, None, None],
    "tiene_productos_ancla": [1, 1, 0, 0],
    "meses_perdiendo_productos": [0, 1, 2, 0],
    "diversificacion_productos": [2, 3, 3, None],
    "limite_compra_total": [1000, 600, 200, 0],
    "consumo_tarjetas_total": [500, 150, 100, 0],
    "utilizacion_limite_total": [0.5, 0.25, 0.5, 0],
    "delta_consumo_tarjetas": [500, -350, -50, -100],
    "ratio_pago_vs_consumo": [0.5, 2, 0, None],
    "tiene_mora_tarjetas": [0, 0, 1, 0],
    "tarjeta_en_cierre": [0, 0, 1, 1],
    "tendencia_consumo_tarjetas_3m": [0, 0, -200, -75],
    "saldo_total_cuentas": [21_150, 6050, 1000, -100],
    "balance_neto_transferencias": [100, -300, 0, -150],
    "ratio_transferencias_emitidas_vs_recibidas": [0.5, None, None, 4],
    "ratio_extracciones_vs_depositos": [0.5, 0.2, None, None],
    "delta_saldo_total": [21_100, -15_100, -5000, -1100],
    "tendencia_saldo_3m": [0, 0, -10_000, -3050],
    "meses_consecutivos_caida_saldo": [0, 1, 2, 2],
    "delta_status_vip": [0, 0, -1, None],
    "ratio_comisiones_vs_rentabilidad": [0.5, None, None, 0],
    "descuentos_totales": [25, 5, 3, 0],
    "delta_descuentos_totales": [25, -20, -2, -3],
    "ratio_descuentos_vs_comisiones": [0.5, 0.25, None, None],
    "delta_comisiones_mantenimiento": [10, -10, 30, 0],
    "uso_servicios_premium": [3, 1, 0, 0],
    "tiene_acreditacion_sueldo": [1, 1, 0, 0],
    "delta_transacciones_payroll": [2, -1, -1, 0],
    "perdio_acreditacion_sueldo": [0, 0, 1, 0],
    "ratio_edad_vs_antiguedad": [3, None, None, 3],
    "delta_monto_payroll": [1200, -400, -800, 0],
    "total_debitos_automaticos": [3, 1, 1, 0],
    "delta_debitos_automaticos": [3, -2, 0, -1],
    "cliente_nuevo_premium": [1, 1, 1, 0],
    "score_senales_abandono": [0, 4, 16, 5],
    "tiene_multiples_senales_abandono": [0, 0, 1, 0],
    "perdio_producto_principal": [0, 0, 1, 1],
    "caida_actividad_severa": [0, 0, 1, 0],
}


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("history")
    rows = [
        dict(zip(history, values, strict=True))
        for history in (HISTORY, CHURNING_HISTORY)
        for values in zip(*history.values())
    ]
    write_rows(data_dir / "customer_months.parquet", rows, SNAPSHOT_ARROW_SCHEMA)
    df = row_features.with_basics(read_extract(spark, str(data_dir)))
    df = row_features.with_per_age(row_features.with_amount_ratios(df), ["mcomisiones"])
    df, _ = run_packs(row_features.with_product_counts(df), ALL_PACKS)
    return df.toArrow().sort_by([(key, "ascending") for key in KEYS])


@pytest.mark.parametrize("name", EXPECTED_FEATURES)
def test_feature_matches_hand_computed_values(features, name):
    assert features[name][:4].to_pylist() == pytest.approx(EXPECTED_FEATURES[name])


@pytest.mark.parametrize("name", EXPECTED_CHURNING_FEATURES)
def test_churner_feature_matches_hand_computed_values(features, name):
    assert features[name][4:].to_pylist() == pytest.approx(
        EXPECTED_CHURNING_FEATURES[name]
    )


def test_income_and_expenses_with_a_null_and_a_zero_divisor(spark, tmp_path):
    base_row = {
        field.name: 1 for field in SNAPSHOT_ARROW_SCHEMA if field.type == "double"
    }
    overrides = [{}, {"mpayroll": None}, {"matm": -16}]
    write_rows(
        tmp_path / "customer_months.parquet",
        [base_row | override for override in overrides],
        SNAPSHOT_ARROW_SCHEMA,
    )
    df = row_features.with_income_expense(read_extract(spark, str(tmp_path)))
    totals = df.select(
        "monto_ganancias", "monto_gastos", "ganancia_gasto_dif"
    ).collect()
    assert totals == [(11, 16, 11 / 17), (None, 16, None), (11, -1, None)]
