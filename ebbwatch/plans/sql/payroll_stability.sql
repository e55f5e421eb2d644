-- Salary deposits and direct debits, and their changes.
WITH filled AS (
    SELECT DISTINCT numero_de_cliente, foto_mes,
        coalesce(try_cast(COLUMNS(* EXCLUDE (numero_de_cliente, foto_mes)) AS DOUBLE), 0)
    FROM customer_months
),
terms AS (
    SELECT *,
        cpayroll_trx + cpayroll2_trx AS n,
        ccuenta_debitos_automaticos + ctarjeta_visa_debitos_automaticos
            + ctarjeta_master_debitos_automaticos AS debits,
        mpayroll + mpayroll2 AS salary
    FROM filled
)
SELECT numero_de_cliente, foto_mes,
    (cpayroll_trx > 0 OR cpayroll2_trx > 0)::INT AS tiene_acreditacion_sueldo,
    (n - lag(n, 1, 0) OVER timeline)::BIGINT AS delta_transacciones_payroll,
    (n = 0 AND lag(n, 1, 0) OVER timeline > 0)::INT AS perdio_acreditacion_sueldo,
    if(cliente_antiguedad > 0, cliente_edad / cliente_antiguedad, NULL) AS ratio_edad_vs_antiguedad,
    salary - lag(salary, 1, 0) OVER timeline AS delta_monto_payroll,
    debits::BIGINT AS total_debitos_automaticos,
    (debits - lag(debits, 1, 0) OVER timeline)::BIGINT AS delta_debitos_automaticos,
    (cliente_antiguedad <= 12)::INT AS cliente_nuevo_premium
FROM terms
WINDOW timeline AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
