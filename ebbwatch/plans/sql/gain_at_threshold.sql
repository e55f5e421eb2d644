-- The profit of contacting everyone at or above the break-even probability.
WITH later AS (
    SELECT numero_de_cliente, foto_mes,
        row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes DESC) - 1 AS months
    FROM (SELECT DISTINCT numero_de_cliente, foto_mes FROM customer_months)
),
scores AS (
    SELECT DISTINCT * FROM test_scores WHERE predicted IS NOT NULL
),
scored AS (
    SELECT scores.*, if(months = 1, 780000, -20000)::BIGINT AS ganancia
    FROM scores JOIN later USING (numero_de_cliente, foto_mes)
    WHERE foto_mes IN (202106, 202107)
)
SELECT experimento, foto_mes, count(*) AS n_clientes,
    count(*) FILTER (predicted >= 0.025) AS contactos,
    count(*) FILTER (predicted >= 0.025 AND scored.ganancia > 0) AS aciertos,
    sum(if(predicted >= 0.025, scored.ganancia, 0))::BIGINT AS ganancia
FROM scored
GROUP BY ALL
