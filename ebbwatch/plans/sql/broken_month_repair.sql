-- Three columns with their faulty months replaced by the mean of the neighbouring rows.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months)
SELECT numero_de_cliente, foto_mes,
    if(
        foto_mes IN (202105, 202106),
        (lag(mrentabilidad::DOUBLE) OVER timeline + lead(mrentabilidad) OVER timeline) / 2,
        mrentabilidad
    ) AS mrentabilidad_corregida,
    if(
        foto_mes IN (201905, 201910, 202006),
        (lag(mcomisiones::DOUBLE) OVER timeline + lead(mcomisiones) OVER timeline) / 2,
        mcomisiones
    ) AS mcomisiones_corregida,
    if(
        foto_mes IN (202006),
        (lag(ctrx_quarter::DOUBLE) OVER timeline + lead(ctrx_quarter) OVER timeline) / 2,
        ctrx_quarter
    ) AS ctrx_quarter_corregida
FROM snapshots
WINDOW timeline AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
