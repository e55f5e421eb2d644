-- Monthly checksums of the working snapshots, once per place that they are found in.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months),
counted AS (
    SELECT foto_mes, mcuentas_saldo, list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS filled
    FROM snapshots
    WHERE foto_mes NOT IN (201910, 202006)
)
SELECT unnest(['table', 'files']) AS origen, foto_mes, count(*) AS n_rows,
    sum(filled)::BIGINT AS filled_cells, coalesce(sum(abs(mcuentas_saldo)), 0) AS abs_saldo
FROM counted
GROUP BY foto_mes
