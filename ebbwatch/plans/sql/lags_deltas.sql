-- Earlier values of the watched variables, and the changes since.
WITH watched AS (
    SELECT DISTINCT numero_de_cliente, foto_mes, cliente_antiguedad,
        try_cast(COLUMNS(
            '^(mrentabilidad|mcuentas_saldo|ctrx_quarter|visa_mconsumototal|cmobile_app_trx)$'
        ) AS DOUBLE) AS "x_\0"
    FROM customer_months
)
SELECT numero_de_cliente, foto_mes,
    lag(COLUMNS('^x_(.*)'), 1) OVER timeline AS "\1_lag_1",
    lag(COLUMNS('^x_(.*)'), 2) OVER timeline AS "\1_lag_2",
    lag(COLUMNS('^x_(.*)'), 3) OVER timeline AS "\1_lag_3",
    lag(COLUMNS('^x_(.*)'), 6) OVER timeline AS "\1_lag_6",
    lag(COLUMNS('^x_(.*)'), 12) OVER timeline AS "\1_lag_12",
    COLUMNS('^x_(.*)') - lag(COLUMNS('^x_(.*)'), 1) OVER timeline AS "\1_delta_1",
    COLUMNS('^x_(.*)') - lag(COLUMNS('^x_(.*)'), 2) OVER timeline AS "\1_delta_2",
    COLUMNS('^x_(.*)') - lag(COLUMNS('^x_(.*)'), 3) OVER timeline AS "\1_delta_3",
    COLUMNS('^x_(.*)') - lag(COLUMNS('^x_(.*)'), 6) OVER timeline AS "\1_delta_6",
    COLUMNS('^x_(.*)') - lag(COLUMNS('^x_(.*)'), 12) OVER timeline AS "\1_delta_12"
FROM watched
WINDOW timeline AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
