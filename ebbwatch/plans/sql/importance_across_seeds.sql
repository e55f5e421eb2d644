-- The features that all of an experiment's seeds list, ranked by summed importance.
WITH lists AS (SELECT DISTINCT * FROM feature_importances),
seeds AS (SELECT experimento, count(DISTINCT semilla) AS n_semillas FROM lists GROUP BY ALL),
sums AS (
    SELECT experimento, feature, n_semillas, sum(importance)::BIGINT AS importance
    FROM lists JOIN seeds USING (experimento)
    GROUP BY experimento, feature, n_semillas
    HAVING count(*) = n_semillas
)
SELECT *,
    importance / nullif(sum(importance) OVER (PARTITION BY experimento), 0) AS share,
    row_number() OVER (PARTITION BY experimento ORDER BY importance DESC, feature) - 1 AS posicion
FROM sums
