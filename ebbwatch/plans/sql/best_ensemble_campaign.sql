-- The contact list of the combination with the best plateau in the last test month.
WITH later AS (
    SELECT numero_de_cliente, foto_mes,
        row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes DESC) - 1 AS months
    FROM (SELECT DISTINCT numero_de_cliente, foto_mes FROM customer_months)
),
scores AS (
    SELECT DISTINCT * FROM test_scores WHERE predicted IS NOT NULL
),
subsets AS (
    SELECT array_to_string(members, ',') AS lista, len(members) AS size, members
    FROM (
        SELECT list_filter(
            ['exp_02', 'exp_03', 'exp_08', 'exp_11'],
            lambda name, i: (mask >> (i - 1)) & 1 = 1
        ) AS members
        FROM range(1, 16) masks(mask)
    )
),
blends AS (
    SELECT lista, numero_de_cliente, foto_mes, round(avg(predicted), 12) AS predicted
    FROM scores
    JOIN (SELECT lista, size, unnest(members) AS experimento FROM subsets) USING (experimento)
    GROUP BY lista, size, numero_de_cliente, foto_mes
    HAVING count(*) = size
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
        PARTITION BY lista, foto_mes ORDER BY predicted DESC, numero_de_cliente
    )
),
peaked AS (
    SELECT *,
        first(posicion) OVER (
            PARTITION BY lista, foto_mes ORDER BY ganancia_acumulada DESC, posicion
        ) AS cliente
    FROM curves
),
figures AS (
    SELECT lista, foto_mes, count(*) AS n_clientes,
        max(predicted) FILTER (posicion = cliente) AS umbral_optimo,
        cliente, max(ganancia_acumulada) AS ganancia_max,
        avg(ganancia_acumulada) FILTER (posicion - cliente BETWEEN -500 AND 499)
            AS ganancia_media_meseta
    FROM peaked
    GROUP BY lista, foto_mes, cliente
),
chosen AS (
    SELECT lista, avg(ganancia_media_meseta) AS ganancia_estimada,
        max(ganancia_media_meseta) FILTER (foto_mes = 202107) AS last_plateau
    FROM figures
    GROUP BY lista
    HAVING last_plateau IS NOT NULL
    ORDER BY last_plateau DESC, len(lista), lista
    LIMIT 1
),
finals AS (
    SELECT DISTINCT * FROM final_scores WHERE predicted IS NOT NULL AND tipo = 'proba'
),
final_blends AS (
    SELECT lista, numero_de_cliente, round(avg(predicted), 12) AS predicted
    FROM finals
    JOIN (SELECT lista, size, unnest(members) AS experimento FROM subsets) USING (experimento)
    GROUP BY lista, size, numero_de_cliente
    HAVING count(*) = size
)
SELECT numero_de_cliente,
    row_number() OVER (ORDER BY predicted DESC, numero_de_cliente) - 1 AS posicion,
    predicted, lista, ganancia_estimada
FROM final_blends JOIN chosen USING (lista)
QUALIFY posicion < 11500
