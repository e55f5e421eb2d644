-- Standard deviations over six rows.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months)
SELECT numero_de_cliente, foto_mes,
    stddev_samp(COLUMNS('^(mpasivos_margen|mcaja_ahorro|mcuentas_saldo|ctarjeta_debito)$'))
        OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes ROWS 5 PRECEDING)
        AS "fe_stddev_6m_\0"
FROM snapshots
