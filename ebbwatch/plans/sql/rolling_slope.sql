-- The slope of the watched variables on tenure, over seven rows.
WITH watched AS (
    SELECT DISTINCT numero_de_cliente, foto_mes, cliente_antiguedad,
        try_cast(COLUMNS(
            '^(mrentabilidad|mcuentas_saldo|ctrx_quarter|visa_mconsumototal|cmobile_app_trx)$'
        ) AS DOUBLE) AS "x_\0"
    FROM customer_months
)
SELECT numero_de_cliente, foto_mes,
    nullif(regr_slope(COLUMNS('^x_(.*)'), cliente_antiguedad) OVER seven, 'nan') AS "\1_slope"
FROM watched
WINDOW seven AS (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS 6 PRECEDING)
