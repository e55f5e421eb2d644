-- Calendar month, transactions scaled to a full quarter, and salary per age.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months)
SELECT numero_de_cliente, foto_mes,
    foto_mes % 100 AS mes,
    ctrx_quarter::DOUBLE
        * CASE cliente_antiguedad WHEN 1 THEN 5 WHEN 2 THEN 2 WHEN 3 THEN 1.2 ELSE 1 END
        AS ctrx_quarter_normalizado,
    mpayroll / nullif(cliente_edad, 0) AS mpayroll_sobre_edad
FROM snapshots
