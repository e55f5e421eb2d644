-- The history features of each customer's greatest month.
WITH watched AS (
    SELECT DISTINCT numero_de_cliente, foto_mes,
        COLUMNS('^(mrentabilidad|mcuentas_saldo|ctrx_quarter)$')::DOUBLE AS "x_\0"
    FROM customer_months
)
SELECT numero_de_cliente, foto_mes,
    count(*) OVER seven::INT AS n_filas,
    lag(COLUMNS('^x_(.*)')) OVER seven AS "\1_lag_1",
    COLUMNS('^x_(.*)') - lag(COLUMNS('^x_(.*)')) OVER seven AS "\1_delta_1",
    max(COLUMNS('^x_(.*)')) OVER seven AS "\1_max",
    min(COLUMNS('^x_(.*)')) OVER seven AS "\1_min",
    mean(COLUMNS('^x_(.*)')) OVER seven AS "\1_mean"
FROM watched
WINDOW seven AS (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS 6 PRECEDING)
QUALIFY foto_mes = max(foto_mes) OVER (PARTITION BY numero_de_cliente)
