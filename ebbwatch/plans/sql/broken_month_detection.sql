-- The columns of each month that are constant or average zero.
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
),
verdicts AS (
    SELECT foto_mes, columna, count(DISTINCT spelling) = 1 AS fixed, abs(avg(x)) <= 1e-9 AS zero
    FROM cells
    WHERE columna <> 'numero_de_cliente'
    GROUP BY ALL
)
SELECT foto_mes,
    count(*) FILTER (fixed)::INT AS n_constantes,
    count(*) FILTER (zero)::INT AS n_media_cero,
    coalesce(list(columna ORDER BY columna) FILTER (fixed), []) AS constantes,
    coalesce(list(columna ORDER BY columna) FILTER (zero), []) AS media_cero
FROM verdicts
GROUP BY foto_mes
