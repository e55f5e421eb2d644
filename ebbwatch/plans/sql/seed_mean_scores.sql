-- Each customer's mean score over an experiment's seeds.
WITH scores AS (
    SELECT DISTINCT * FROM replica_scores WHERE predicted IS NOT NULL
),
seeds AS (SELECT experimento, foto_mes, count(DISTINCT semilla) AS n FROM scores GROUP BY ALL)
SELECT experimento, foto_mes, numero_de_cliente, count(*) AS n_semillas,
    avg(predicted) AS predicted, count(*) = max(n) AS completo
FROM scores JOIN seeds USING (experimento, foto_mes)
GROUP BY ALL
