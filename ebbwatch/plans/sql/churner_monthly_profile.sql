-- Monthly statistics of every number, among the customers about to leave.
WITH later AS (
    SELECT numero_de_cliente, foto_mes,
        row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes DESC) - 1 AS months
    FROM (SELECT DISTINCT numero_de_cliente, foto_mes FROM customer_months)
),
labels AS (
    SELECT numero_de_cliente, foto_mes,
        CASE
            WHEN foto_mes < 202109 AND months = 0 THEN 'BAJA+1'
            WHEN foto_mes < 202108 THEN if(months = 1, 'BAJA+2', 'Continua')
        END AS clase_ternaria
    FROM later
),
leavers AS (
    SELECT DISTINCT customer_months.*
    FROM customer_months JOIN labels USING (numero_de_cliente, foto_mes)
    WHERE clase_ternaria LIKE 'BAJA%'
),
texts AS (
    FROM (SELECT foto_mes AS month, COLUMNS(* EXCLUDE (foto_mes))::VARCHAR FROM leavers)
    UNPIVOT INCLUDE NULLS (cell FOR columna IN (COLUMNS(* EXCLUDE (month))))
),
cells AS (
    SELECT month AS foto_mes, columna, columna NOT LIKE '_mobile_app%' AS is_number,
        if(is_number, cell, NULL)::DOUBLE AS x,
        if(is_number AND cell = '-0.0', '0.0', cell) AS spelling
    FROM texts
)
SELECT foto_mes, columna, count(x) AS n, count(DISTINCT x) AS nunique, avg(x) AS media,
    stddev_samp(x) AS desvio
FROM cells
WHERE is_number AND columna <> 'numero_de_cliente'
GROUP BY ALL
