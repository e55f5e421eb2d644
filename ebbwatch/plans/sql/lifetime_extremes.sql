-- Extremes of the watched variables over each customer's whole history.
WITH watched AS (
    SELECT DISTINCT numero_de_cliente, foto_mes, cliente_antiguedad,
        try_cast(COLUMNS(
            '^(mrentabilidad|mcuentas_saldo|ctrx_quarter|visa_mconsumototal|cmobile_app_trx)$'
        ) AS DOUBLE) AS "x_\0"
    FROM customer_months
)
SELECT numero_de_cliente, foto_mes,
    max(COLUMNS('^x_(.*)')) OVER (PARTITION BY numero_de_cliente) AS "max_\1",
    min(COLUMNS('^x_(.*)')) OVER (PARTITION BY numero_de_cliente) AS "min_\1"
FROM watched
