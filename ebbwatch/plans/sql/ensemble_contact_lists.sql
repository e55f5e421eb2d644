-- The best 11,500 customers of every combination of four models.
WITH subsets AS (
    SELECT array_to_string(members, ',') AS lista, len(members) AS size, members
    FROM (
        SELECT list_filter(
            ['exp_02', 'exp_03', 'exp_08', 'exp_11'],
            lambda name, i: (mask >> (i - 1)) & 1 = 1
        ) AS members
        FROM range(1, 16) masks(mask)
    )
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
SELECT lista, numero_de_cliente,
    row_number() OVER (PARTITION BY lista ORDER BY predicted DESC, numero_de_cliente) - 1
        AS posicion,
    predicted
FROM final_blends
QUALIFY posicion < 11500
