-- Twenty-bin histograms of the seeds' plateau gains.
WITH later AS (
    SELECT numero_de_cliente, foto_mes,
        row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes DESC) - 1 AS months
    FROM (SELECT DISTINCT numero_de_cliente, foto_mes FROM customer_months)
),
scores AS (
    SELECT DISTINCT * FROM replica_scores WHERE predicted IS NOT NULL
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
),
plateaus AS (SELECT experimento, foto_mes, ganancia_media_meseta AS x FROM figures),
bins AS (
    SELECT experimento, foto_mes, unnest(range(20))::INT AS bin,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM plateaus
    GROUP BY experimento, foto_mes
)
SELECT experimento, foto_mes, bin,
    lo + (hi - lo) * bin / 20 AS desde,
    lo + (hi - lo) * (bin + 1) / 20 AS hasta,
    count(*) FILTER (least(floor(20 * (x - lo) / (hi - lo)), 19) = bin) AS n_semillas
FROM bins JOIN plateaus USING (experimento, foto_mes)
GROUP BY experimento, foto_mes, bin, lo, hi
