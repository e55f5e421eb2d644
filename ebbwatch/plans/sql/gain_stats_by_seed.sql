-- Peak and plateau of each seed's gain curve and of the seeds' mean.
WITH later AS (
    SELECT numero_de_cliente, foto_mes,
        row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes DESC) - 1 AS months
    FROM (SELECT DISTINCT numero_de_cliente, foto_mes FROM customer_months)
),
scores AS (
    SELECT DISTINCT * FROM replica_scores WHERE predicted IS NOT NULL
),
scorings AS (
    SELECT experimento, foto_mes, numero_de_cliente, semilla::VARCHAR AS semilla, predicted
    FROM scores
    UNION ALL
    SELECT experimento, foto_mes, numero_de_cliente, 'ensamble_semillas', round(avg(predicted), 12)
    FROM scores
    GROUP BY ALL
),
scored AS (
    SELECT scorings.*, if(months = 1, 780000, -20000)::BIGINT AS ganancia
    FROM scorings JOIN later USING (numero_de_cliente, foto_mes)
    WHERE foto_mes IN (202106, 202107)
),
curves AS (
    SELECT *, row_number() OVER best_first - 1 AS posicion,
        sum(ganancia) OVER best_first::BIGINT AS ganancia_acumulada
    FROM scored
    WINDOW best_first AS (
        PARTITION BY experimento, foto_mes, semilla ORDER BY predicted DESC, numero_de_cliente
    )
),
peaked AS (
    SELECT *,
        first(posicion) OVER (
            PARTITION BY experimento, foto_mes, semilla ORDER BY ganancia_acumulada DESC, posicion
        ) AS cliente
    FROM curves
),
figures AS (
    SELECT experimento, foto_mes, semilla, count(*) AS n_clientes,
        max(predicted) FILTER (posicion = cliente) AS umbral_optimo,
        cliente, max(ganancia_acumulada) AS ganancia_max,
        avg(ganancia_acumulada) FILTER (posicion - cliente BETWEEN -500 AND 499)
            AS ganancia_media_meseta
    FROM peaked
    GROUP BY experimento, foto_mes, semilla, cliente
)
SELECT * EXCLUDE (n_clientes), cliente + 1 AS contactos,
    semilla = 'ensamble_semillas'
        OR rank() OVER (PARTITION BY experimento, foto_mes ORDER BY ganancia_media_meseta DESC) <= 6
        AS destacada
FROM figures
