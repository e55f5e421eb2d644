-- The labels once all snapshots have arrived.
WITH later AS (
    SELECT numero_de_cliente, foto_mes,
        row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes DESC) - 1 AS months
    FROM (SELECT DISTINCT numero_de_cliente, foto_mes FROM customer_months)
),
dated AS (
    SELECT *, foto_mes // 100 * 12 + foto_mes % 100 AS month, max(month) OVER () - month AS age
    FROM later
)
SELECT numero_de_cliente, foto_mes,
    CASE
        WHEN age >= 1 AND months = 0 THEN 'BAJA+1'
        WHEN age >= 2 THEN if(months = 1, 'BAJA+2', 'Continua')
    END AS clase_ternaria
FROM dated
