-- The customer-months that differ between the labelled table before and after the update.
WITH merged AS (
    SELECT * FROM customer_months_update
    UNION
    SELECT * FROM customer_months
    ANTI JOIN customer_months_update USING (numero_de_cliente, foto_mes)
),
restated AS (SELECT * FROM customer_months_update EXCEPT SELECT * FROM customer_months),
later AS (
    SELECT numero_de_cliente, foto_mes,
        row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes DESC) - 1 AS months
    FROM (SELECT DISTINCT numero_de_cliente, foto_mes FROM customer_months)
),
labels AS (
    SELECT numero_de_cliente, foto_mes,
        CASE
            WHEN foto_mes < 202109 AND months = 0 THEN 'BAJA+1'
            WHEN foto_mes < 202108 THEN if(months = 1, 'BAJA+2', 'Continua')
        END AS clase_ternaria
    FROM later
),
later_after AS (
    SELECT numero_de_cliente, foto_mes,
        row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes DESC) - 1 AS months
    FROM (SELECT DISTINCT numero_de_cliente, foto_mes FROM merged)
),
labels_after AS (
    SELECT numero_de_cliente, foto_mes,
        CASE
            WHEN foto_mes < 202109 AND months = 0 THEN 'BAJA+1'
            WHEN foto_mes < 202108 THEN if(months = 1, 'BAJA+2', 'Continua')
        END AS clase_ternaria
    FROM later_after
)
SELECT numero_de_cliente, foto_mes,
    CASE
        WHEN labels.foto_mes IS NULL THEN 'inserted'
        WHEN restated.foto_mes IS NOT NULL THEN 'updated'
        WHEN labels.clase_ternaria IS DISTINCT FROM labels_after.clase_ternaria THEN 'relabelled'
    END AS cambio,
    labels.clase_ternaria AS clase_antes, labels_after.clase_ternaria AS clase_despues,
    merged.mrentabilidad, merged.mcuentas_saldo
FROM merged
JOIN labels_after USING (numero_de_cliente, foto_mes)
LEFT JOIN labels USING (numero_de_cliente, foto_mes)
LEFT JOIN restated USING (numero_de_cliente, foto_mes)
WHERE cambio IS NOT NULL
