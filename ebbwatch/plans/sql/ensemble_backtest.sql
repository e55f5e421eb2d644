-- The gain curve of four models' mean, with its first peak marked.
WITH later AS (
    SELECT numero_de_cliente, foto_mes,
        row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes DESC) - 1 AS months
    FROM (SELECT DISTINCT numero_de_cliente, foto_mes FROM customer_months)
),
scores AS (
    SELECT DISTINCT * FROM test_scores WHERE predicted IS NOT NULL
),
blends AS (
    SELECT numero_de_cliente, foto_mes, round(avg(predicted), 12) AS predicted
    FROM scores
    WHERE experimento IN ('exp_02', 'exp_03', 'exp_08', 'exp_11')
    GROUP BY ALL
    HAVING count(*) = 4
),
scored AS (
    SELECT blends.*, if(months = 1, 780000, -20000)::BIGINT AS ganancia
    FROM blends JOIN later USING (numero_de_cliente, foto_mes)
    WHERE foto_mes IN (202106, 202107)
),
curves AS (
    SELECT *, row_number() OVER best_first - 1 AS posicion,
        sum(ganancia) OVER best_first::BIGINT AS ganancia_acumulada
    FROM scored
    WINDOW best_first AS (
        PARTITION BY foto_mes ORDER BY predicted DESC, numero_de_cliente
    )
)
SELECT numero_de_cliente, foto_mes, predicted, posicion, ganancia_acumulada,
    row_number() OVER (PARTITION BY foto_mes ORDER BY ganancia_acumulada DESC, posicion) = 1
        AS es_optimo
FROM curves
