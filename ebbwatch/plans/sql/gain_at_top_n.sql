-- The profit of contacting fixed numbers of the best customers.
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
),
curves AS (
    SELECT *, row_number() OVER best_first - 1 AS posicion,
        sum(ganancia) OVER best_first::BIGINT AS ganancia_acumulada
    FROM scored
    WINDOW best_first AS (
        PARTITION BY experimento, foto_mes ORDER BY predicted DESC, numero_de_cliente
    )
)
SELECT experimento, foto_mes, n, count(*) AS contactos,
    count(*) FILTER (sized.ganancia > 0) AS aciertos, sum(sized.ganancia)::BIGINT AS ganancia
FROM (SELECT *, unnest([10, 100, 1000, 10000]) AS n FROM curves) sized
WHERE posicion < n
GROUP BY ALL
