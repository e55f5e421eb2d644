-- Voluntary transactions, their digital share and their changes.
WITH filled AS (
    SELECT DISTINCT numero_de_cliente, foto_mes,
        coalesce(try_cast(COLUMNS(* EXCLUDE (numero_de_cliente, foto_mes)) AS DOUBLE), 0)
    FROM customer_months
),
terms AS (
    SELECT *,
        cmobile_app_trx + chomebanking_transacciones AS d,
        d + ccajas_transacciones + catm_trx AS t
    FROM filled
)
SELECT numero_de_cliente, foto_mes,
    t AS fe_total_trx_voluntarias,
    d / nullif(t, 0) AS fe_ratio_engagement_digital,
    t - lag(t, 3) OVER timeline AS fe_delta_active_quarter,
    (t - lag(t) OVER timeline) / nullif(lag(t) OVER timeline, 0) AS fe_pct_cambio_trx
FROM terms
WINDOW timeline AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
