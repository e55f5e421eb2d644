-- The distinct rows of both extracts with label, weight and targets.
WITH united AS (SELECT * FROM customer_months UNION SELECT * FROM customer_months_update),
later AS (
    SELECT numero_de_cliente, foto_mes,
        row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes DESC) - 1 AS months
    FROM (SELECT DISTINCT numero_de_cliente, foto_mes FROM united)
),
labels AS (
    SELECT numero_de_cliente, foto_mes,
        CASE
            WHEN foto_mes < 202109 AND months = 0 THEN 'BAJA+1'
            WHEN foto_mes < 202108 THEN if(months = 1, 'BAJA+2', 'Continua')
        END AS clase_ternaria
    FROM later
)
SELECT numero_de_cliente, foto_mes, mrentabilidad, mcuentas_saldo, clase_ternaria,
    CASE clase_ternaria WHEN 'BAJA+2' THEN 1.00002 WHEN 'BAJA+1' THEN 1.00001 ELSE 1 END::DOUBLE
        AS clase_peso,
    if(clase_ternaria = 'Continua', 0, 1) AS clase_binaria,
    if(clase_ternaria = 'BAJA+2', 1, 0) AS clase_binaria_2
FROM united JOIN labels USING (numero_de_cliente, foto_mes)
