-- Twenty equally filled bins of each amount within its month.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months)
SELECT numero_de_cliente, foto_mes,
    ntile(20) OVER (
        PARTITION BY foto_mes
        ORDER BY COLUMNS('^(?:m[^a]|ma[^s]|master_m|visa_m).*$') NULLS LAST, numero_de_cliente
    )::INT AS "\0_percentil"
FROM snapshots
