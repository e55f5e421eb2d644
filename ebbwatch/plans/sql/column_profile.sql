-- Family, nulls, distinct values and kind of every column.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months),
texts AS (
    FROM (SELECT foto_mes AS month, COLUMNS(*)::VARCHAR FROM snapshots)
    UNPIVOT INCLUDE NULLS (cell FOR columna IN (COLUMNS(* EXCLUDE (month))))
),
cells AS (
    SELECT month AS foto_mes, columna, columna NOT LIKE '_mobile_app%' AS is_number,
        if(is_number, cell, NULL)::DOUBLE AS x,
        if(is_number AND cell = '-0.0', '0.0', cell) AS spelling
    FROM texts
)
SELECT columna,
    CASE
        WHEN columna IN ('numero_de_cliente', 'foto_mes', 'active_quarter')
            OR regexp_matches(columna, '_(edad|antiguedad|fvencimiento|fultimo_cierre)$')
            THEN 'excluded'
        WHEN columna NOT LIKE 'master%' AND columna[1] IN ('m', 'c', 't') THEN columna[1]
        ELSE 'r'
    END AS familia,
    is_number AS es_numerica,
    count(*) - count(spelling) AS n_nulos,
    count(DISTINCT spelling) AS nunique,
    nunique + sign(n_nulos) <= 1 AS es_constante,
    CASE WHEN nunique <= 2 THEN 'binary' WHEN nunique <= 5 THEN 'categorical' ELSE 'numeric' END
        AS tipo
FROM cells
GROUP BY columna, is_number
