-- The places of the noise features in each experiment's ranking.
WITH lists AS (SELECT DISTINCT * FROM feature_importances),
seeds AS (SELECT experimento, count(DISTINCT semilla) AS n_semillas FROM lists GROUP BY ALL),
sums AS (
    SELECT experimento, feature, n_semillas, sum(importance)::BIGINT AS importance
    FROM lists JOIN seeds USING (experimento)
    GROUP BY experimento, feature, n_semillas
    HAVING count(*) = n_semillas
)
SELECT experimento, feature, importance,
    row_number() OVER ranking - 1 AS posicion,
    count(*) FILTER (feature NOT LIKE 'canarito%') OVER ranking AS reales_antes,
    count(*) FILTER (feature NOT LIKE 'canarito%')
        OVER (ranking ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS reales_despues
FROM sums
WINDOW ranking AS (PARTITION BY experimento ORDER BY importance DESC, feature)
QUALIFY posicion >= 0 AND feature LIKE 'canarito%'
