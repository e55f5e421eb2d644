-- Checksums of three lags and deltas of every variable, with the run that adds them.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months),
cells AS (
    FROM (
        SELECT numero_de_cliente AS customer, foto_mes AS month, cliente_antiguedad AS tenure,
            try_cast(COLUMNS(* EXCLUDE (numero_de_cliente, foto_mes)) AS DOUBLE)
        FROM snapshots
    ) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (customer, month, tenure))))
),
variables AS (
    FROM cells
    WHERE name NOT IN ('mes', 'active_quarter', 'cliente_edad', 'cliente_antiguedad')
        AND NOT regexp_matches(name, 'fvencimiento|fultimo_cierre')
),
history AS (
    SELECT name,
        lag(x, 1) OVER timeline AS lag_1, x - lag(x, 1) OVER timeline AS delta_1,
        lag(x, 2) OVER timeline AS lag_2, x - lag(x, 2) OVER timeline AS delta_2,
        lag(x, 3) OVER timeline AS lag_3, x - lag(x, 3) OVER timeline AS delta_3
    FROM variables
    WINDOW timeline AS (PARTITION BY name, customer ORDER BY month)
),
added AS (
    SELECT name || '_' || kind AS feature, x
    FROM history UNPIVOT INCLUDE NULLS (x FOR kind IN (COLUMNS(* EXCLUDE (name))))
)
SELECT feature, if(ends_with(feature, '_lag_1'), 1, 2) AS added_in_run,
    count(x) AS filled, coalesce(sum(abs(x)), 0) AS abs_sum
FROM added
GROUP BY feature
