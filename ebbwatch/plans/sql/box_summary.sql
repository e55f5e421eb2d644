-- Exact box-plot figures of profitability.
WITH series AS (
    FROM (
        SELECT mrentabilidad,
            if(mrentabilidad > 0 AND mrentabilidad < 40000, mrentabilidad, NULL)
                AS mrentabilidad_acotada
        FROM (SELECT DISTINCT * FROM customer_months)
    ) UNPIVOT (x FOR serie IN (COLUMNS(*)))
),
quartiles AS (
    SELECT serie, quantile_cont(x, 0.25) AS q1, median(x) AS mediana, quantile_cont(x, 0.75) AS q3
    FROM series
    GROUP BY serie
),
fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM series JOIN quartiles USING (serie)
)
SELECT serie, count(*) AS n, min(x) AS minimo, q1, mediana, q3, max(x) AS maximo,
    min(x) FILTER (inside) AS bigote_inf,
    max(x) FILTER (inside) AS bigote_sup,
    count(*) FILTER (NOT inside) AS n_atipicos
FROM fenced
GROUP BY ALL
