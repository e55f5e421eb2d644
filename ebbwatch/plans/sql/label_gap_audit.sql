-- Customer-months that are followed by a gap or by nothing.
WITH followed AS (
    SELECT numero_de_cliente, foto_mes,
        lead(foto_mes, 1) OVER timeline AS foto_mes_1,
        lead(foto_mes, 2) OVER timeline AS foto_mes_2,
        strptime(foto_mes::VARCHAR, '%Y%m') AS day
    FROM (SELECT DISTINCT numero_de_cliente, foto_mes FROM customer_months)
    WINDOW timeline AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
)
SELECT * EXCLUDE (day),
    CASE
        WHEN foto_mes_1 IS NULL AND foto_mes < (SELECT max(foto_mes) FROM followed) THEN 'left'
        WHEN foto_mes_1 <> strftime(day + INTERVAL 1 MONTH, '%Y%m')::INT THEN 'gap_next'
        WHEN foto_mes_2 <> strftime(day + INTERVAL 2 MONTH, '%Y%m')::INT THEN 'gap_after_next'
    END AS hallazgo
FROM followed
WHERE hallazgo IS NOT NULL
