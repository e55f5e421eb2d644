-- Balances, transfers, withdrawals and runs of falling balance.
WITH filled AS (
    SELECT DISTINCT numero_de_cliente, foto_mes,
        coalesce(try_cast(COLUMNS(* EXCLUDE (numero_de_cliente, foto_mes)) AS DOUBLE), 0)
    FROM customer_months
),
terms AS (
    SELECT *,
        mcuenta_corriente + mcaja_ahorro AS a,
        a + mcaja_ahorro_adicional AS b,
        b + mcaja_ahorro_dolares AS s,
        mcheques_depositados + mpayroll AS deposits
    FROM filled
)
SELECT numero_de_cliente, foto_mes,
    s AS saldo_total_cuentas,
    mtransferencias_recibidas - mtransferencias_emitidas AS balance_neto_transferencias,
    if(mtransferencias_recibidas > 0, mtransferencias_emitidas / mtransferencias_recibidas, NULL)
        AS ratio_transferencias_emitidas_vs_recibidas,
    if(deposits > 0, mextraccion_autoservicio / deposits, NULL) AS ratio_extracciones_vs_depositos,
    b - lag(b, 1, 0) OVER timeline AS delta_saldo_total,
    if(lag(a, 2) OVER timeline > 0, (a - lag(a, 2) OVER timeline) / 2, 0) AS tendencia_saldo_3m,
    if(lag(s) OVER timeline > s, if(lag(s, 2) OVER timeline > lag(s) OVER timeline, 2, 1), 0)
        AS meses_consecutivos_caida_saldo
FROM terms
WINDOW timeline AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
