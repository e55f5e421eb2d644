-- Each model's final ranking, cut where its back-test peaked.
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
    WHERE foto_mes IN (202107)
),
curves AS (
    SELECT *, row_number() OVER best_first - 1 AS posicion,
        sum(ganancia) OVER best_first::BIGINT AS ganancia_acumulada
    FROM scored
    WINDOW best_first AS (
        PARTITION BY experimento ORDER BY predicted DESC, numero_de_cliente
    )
),
cuts AS (
    SELECT experimento, first(posicion ORDER BY ganancia_acumulada DESC, posicion) AS corte
    FROM curves
    GROUP BY experimento
),
finals AS (
    SELECT DISTINCT * FROM final_scores WHERE predicted IS NOT NULL AND tipo = 'proba'
)
SELECT experimento, numero_de_cliente, predicted,
    row_number() OVER (PARTITION BY experimento ORDER BY predicted DESC, numero_de_cliente) - 1
        AS posicion,
    corte, (posicion < corte)::INT AS contacto
FROM finals JOIN cuts USING (experimento)
