-- Ten-bin histograms of age, tenure and profitability.
WITH series AS (
    FROM (
        SELECT cliente_edad, cliente_antiguedad, mrentabilidad, mrentabilidad_annual,
            if(mrentabilidad > 0 AND mrentabilidad < 40000, mrentabilidad, NULL)
                AS mrentabilidad_acotada
        FROM (SELECT DISTINCT * FROM customer_months)
    ) UNPIVOT (x FOR serie IN (COLUMNS(*)))
),
bins AS (
    SELECT serie, unnest(range(10))::INT AS bin,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM series
    GROUP BY serie
)
SELECT serie, bin,
    lo + (hi - lo) * bin / 10 AS desde,
    lo + (hi - lo) * (bin + 1) / 10 AS hasta,
    count(*) FILTER (least(floor(10 * (x - lo) / (hi - lo)), 9) = bin) AS n
FROM bins JOIN series USING (serie)
GROUP BY serie, bin, lo, hi
