-- Limit, use, repayment, arrears and closing of both cards together.
WITH filled AS (
    SELECT DISTINCT numero_de_cliente, foto_mes,
        coalesce(try_cast(COLUMNS(* EXCLUDE (numero_de_cliente, foto_mes)) AS DOUBLE), 0)
    FROM customer_months
),
terms AS (
    SELECT *,
        visa_mlimitecompra + master_mlimitecompra AS allowed,
        visa_mconsumototal + master_mconsumototal AS c
    FROM filled
)
SELECT numero_de_cliente, foto_mes,
    allowed AS limite_compra_total,
    c AS consumo_tarjetas_total,
    if(allowed > 0, c / allowed, 0) AS utilizacion_limite_total,
    c - lag(c, 1, 0) OVER timeline AS delta_consumo_tarjetas,
    if(c > 0, (visa_mpagado + master_mpagado) / c, NULL) AS ratio_pago_vs_consumo,
    (visa_delinquency = 1 OR master_delinquency = 1)::INT AS tiene_mora_tarjetas,
    (visa_status IN (6, 7, 9) OR master_status IN (6, 7, 9))::INT AS tarjeta_en_cierre,
    if(lag(c, 2) OVER timeline > 0, (c - lag(c, 2) OVER timeline) / 2, 0)
        AS tendencia_consumo_tarjetas_3m
FROM terms
WINDOW timeline AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
