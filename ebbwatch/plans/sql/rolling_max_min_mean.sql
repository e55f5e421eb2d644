-- Extremes and mean of the watched variables over seven rows.
WITH watched AS (
    SELECT DISTINCT numero_de_cliente, foto_mes, cliente_antiguedad,
        try_cast(COLUMNS(
            '^(mrentabilidad|mcuentas_saldo|ctrx_quarter|visa_mconsumototal|cmobile_app_trx)$'
        ) AS DOUBLE) AS "x_\0"
    FROM customer_months
)
SELECT numero_de_cliente, foto_mes,
    max(COLUMNS('^x_(.*)')) OVER seven AS "\1_max",
    min(COLUMNS('^x_(.*)')) OVER seven AS "\1_min",
    mean(COLUMNS('^x_(.*)')) OVER seven AS "\1_mean"
FROM watched
WINDOW seven AS (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS 6 PRECEDING)
