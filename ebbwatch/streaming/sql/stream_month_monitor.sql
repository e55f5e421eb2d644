-- Nulls, zeros and mean of each amount and month, once all snapshots have arrived.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months)
SELECT foto_mes, columna, count(*) AS n_clientes, count(*) - count(x) AS n_nulos,
    count(*) FILTER (x = 0) AS n_ceros, avg(x) AS media, bool_and(coalesce(x, 0) = 0) AS alarma
FROM snapshots
UNPIVOT INCLUDE NULLS (x FOR columna IN (COLUMNS('^(?:m[^a]|ma[^s]|master_m|visa_m).*$')))
GROUP BY foto_mes, columna
