-- Each amount other than the card fields, per year of age.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months)
SELECT numero_de_cliente, foto_mes,
    coalesce(COLUMNS('^m(?:[^a]|a[^s]).*$'), 0) / nullif(cliente_edad, 0) AS "\0_sobre_edad"
FROM snapshots
