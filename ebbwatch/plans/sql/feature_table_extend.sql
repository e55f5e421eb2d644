-- Three new variables and their history.
WITH basics AS (
    SELECT numero_de_cliente, foto_mes,
        cliente_antiguedad,
        foto_mes % 100 AS mes,
        ctrx_quarter::DOUBLE
            * CASE cliente_antiguedad WHEN 1 THEN 5 WHEN 2 THEN 2 WHEN 3 THEN 1.2 ELSE 1 END
            AS ctrx_quarter_normalizado,
        mpayroll / nullif(cliente_edad, 0) AS mpayroll_sobre_edad
    FROM (SELECT DISTINCT * FROM customer_months)
),
binned AS (
    SELECT *,
        ntile(20) OVER (
            PARTITION BY foto_mes ORDER BY mpayroll_sobre_edad NULLS LAST, numero_de_cliente
        )::INT AS mpayroll_sobre_edad_percentil
    FROM basics
)
SELECT * EXCLUDE (cliente_antiguedad),
    lag(COLUMNS('^(ctrx|mpayroll).*')::DOUBLE, 1) OVER seven AS "\0_lag_1",
    lag(COLUMNS('^(ctrx|mpayroll).*')::DOUBLE, 2) OVER seven AS "\0_lag_2",
    lag(COLUMNS('^(ctrx|mpayroll).*')::DOUBLE, 3) OVER seven AS "\0_lag_3",
    COLUMNS('^(ctrx|mpayroll).*') - lag(COLUMNS('^(ctrx|mpayroll).*')::DOUBLE, 1) OVER seven
        AS "\0_delta_1",
    COLUMNS('^(ctrx|mpayroll).*') - lag(COLUMNS('^(ctrx|mpayroll).*')::DOUBLE, 2) OVER seven
        AS "\0_delta_2",
    COLUMNS('^(ctrx|mpayroll).*') - lag(COLUMNS('^(ctrx|mpayroll).*')::DOUBLE, 3) OVER seven
        AS "\0_delta_3",
    nullif(regr_slope(COLUMNS('^(ctrx|mpayroll).*'), cliente_antiguedad) OVER seven, 'nan')
        AS "\0_slope",
    max(COLUMNS('^(ctrx|mpayroll).*')::DOUBLE) OVER seven AS "\0_max",
    min(COLUMNS('^(ctrx|mpayroll).*')::DOUBLE) OVER seven AS "\0_min"
FROM binned
WINDOW seven AS (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS 6 PRECEDING)
