-- Ranks from 0 to 1 within each month.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months)
SELECT numero_de_cliente, foto_mes,
    percent_rank() OVER (
        PARTITION BY foto_mes
        ORDER BY COLUMNS('^(mcuentas_saldo|mrentabilidad|visa_mconsumototal)$') NULLS LAST
    ) AS "\0_rank"
FROM snapshots
