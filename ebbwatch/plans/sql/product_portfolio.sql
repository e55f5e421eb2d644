-- The mix of products, and whether their number is falling.
WITH filled AS (
    SELECT DISTINCT numero_de_cliente, foto_mes,
        coalesce(try_cast(COLUMNS(* EXCLUDE (numero_de_cliente, foto_mes)) AS DOUBLE), 0)
    FROM customer_months
),
held AS (
    SELECT numero_de_cliente, foto_mes, cproductos::BIGINT AS p,
        coalesce(lag(cproductos, 1) OVER timeline, cproductos) AS p1,
        coalesce(lag(cproductos, 2) OVER timeline, cproductos) AS p2
    FROM (SELECT DISTINCT * FROM customer_months)
    WINDOW timeline AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
)
SELECT numero_de_cliente, foto_mes,
    p - p1 AS delta_productos,
    (cprestamos_personales + cprestamos_prendarios + cprestamos_hipotecarios)::BIGINT
        AS total_productos_credito,
    (cplazo_fijo + cinversion1 + cinversion2)::BIGINT AS total_productos_ahorro,
    if(total_productos_ahorro > 0, total_productos_credito / total_productos_ahorro, NULL)
        AS ratio_productos_credito_vs_ahorro,
    (cprestamos_hipotecarios > 0 OR cpayroll_trx > 0 OR cinversion1 + cinversion2 > 0)::INT
        AS tiene_productos_ancla,
    CASE WHEN p < p1 AND p1 < p2 THEN 2 WHEN p < p1 THEN 1 ELSE 0 END AS meses_perdiendo_productos,
    p / greatest(ccuenta_corriente, ccaja_ahorro, ctarjeta_visa, ctarjeta_master, 1)
        AS diversificacion_productos
FROM filled JOIN held USING (numero_de_cliente, foto_mes)
