-- Change, ratio to the past mean, slope and recent falls of profitability.
WITH filled AS (
    SELECT DISTINCT numero_de_cliente, foto_mes,
        coalesce(try_cast(COLUMNS(* EXCLUDE (numero_de_cliente, foto_mes)) AS DOUBLE), 0)
    FROM customer_months
),
terms AS (
    SELECT numero_de_cliente, foto_mes, mrentabilidad AS x,
        lag(mrentabilidad) OVER timeline AS previous,
        avg(mrentabilidad) OVER (timeline ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS past
    FROM filled
    WINDOW timeline AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
)
SELECT numero_de_cliente, foto_mes,
    x - previous AS fe_delta_rentabilidad,
    if(abs(past) > 1e-9, x / past, NULL) AS fe_ratio_rentab_vs_prom,
    nullif(regr_slope(x, foto_mes - 202000) OVER (timeline ROWS 2 PRECEDING), 'nan')
        AS fe_slope_rentab_3m,
    sum(if(x < previous, 1, 0)) OVER (timeline ROWS 3 PRECEDING)::INT AS fe_meses_caida_rentab
FROM terms
WINDOW timeline AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
