-- Counts and shares of the values of the integer columns that have few.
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
counts AS (
    SELECT columna, x, count(*) AS n
    FROM cells JOIN (DESCRIBE customer_months) ON column_name = columna
    WHERE column_type = 'INTEGER' AND x IS NOT NULL
    GROUP BY ALL
)
SELECT columna, x::INT AS valor, n, n / sum(n) OVER (PARTITION BY columna) AS share
FROM counts
QUALIFY count(*) OVER (PARTITION BY columna) <= 5 OR columna IN ('cproductos', 'ccuenta_corriente')
