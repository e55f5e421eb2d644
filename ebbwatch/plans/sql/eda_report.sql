-- The monthly mean and distinct count of every column.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months),
texts AS (
    FROM (SELECT foto_mes AS month, COLUMNS(* EXCLUDE (foto_mes))::VARCHAR FROM snapshots)
    UNPIVOT INCLUDE NULLS (cell FOR columna IN (COLUMNS(* EXCLUDE (month))))
),
cells AS (
    SELECT month AS foto_mes, columna, columna NOT LIKE '_mobile_app%' AS is_number,
        if(is_number, cell, NULL)::DOUBLE AS x,
        if(is_number AND cell = '-0.0', '0.0', cell) AS spelling
    FROM texts
)
SELECT foto_mes, columna, avg(x) AS media, count(DISTINCT spelling) AS nunique
FROM cells
GROUP BY ALL
