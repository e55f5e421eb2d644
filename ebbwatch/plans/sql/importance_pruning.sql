-- The features with at most 0.02 percent of their list's importance.
WITH lists AS (
    SELECT *, sum(importance) OVER (PARTITION BY experimento, semilla) AS total
    FROM (SELECT DISTINCT * FROM feature_importances)
)
SELECT experimento, semilla, feature, 100 * importance / total AS importance_pct,
    feature IN (SELECT column_name FROM (DESCRIBE customer_months)) AS en_tabla
FROM lists
WHERE total > 0 AND importance * 5000 <= total AND feature NOT IN ('numero_de_cliente', 'foto_mes')
