-- The weighted abandonment score and three alarms.
WITH filled AS (
    SELECT DISTINCT numero_de_cliente, foto_mes,
        coalesce(try_cast(COLUMNS(* EXCLUDE (numero_de_cliente, foto_mes)) AS DOUBLE), 0)
    FROM customer_months
),
terms AS (
    SELECT *,
        mcuenta_corriente + mcaja_ahorro AS a,
        a + mcaja_ahorro_adicional AS b,
        b + mcaja_ahorro_dolares AS s,
        cpayroll_trx + cpayroll2_trx AS n,
        ccuenta_debitos_automaticos + ctarjeta_visa_debitos_automaticos
            + ctarjeta_master_debitos_automaticos AS debits,
        cmobile_app_trx + chomebanking_transacciones + ccajas_transacciones + catm_trx AS t
    FROM filled
),
with_nulls AS (
    SELECT DISTINCT numero_de_cliente, foto_mes, cproductos AS p, cliente_vip AS vip
    FROM customer_months
),
signs AS (
    SELECT numero_de_cliente, foto_mes,
        if(p < lag(p) OVER timeline, 1, 0) AS fewer_products,
        if(lag(p) OVER timeline < lag(p, 2) OVER timeline, 1, 0) AS fewer_before,
        b - lag(b, 1, 0) OVER timeline AS balance_change,
        if(s < lag(s) OVER timeline AND lag(s) OVER timeline < lag(s, 2) OVER timeline, 1, 0)
            AS two_falls,
        (visa_delinquency = 1 OR master_delinquency = 1)::INT AS arrears,
        (visa_status IN (6, 7, 9) OR master_status IN (6, 7, 9))::INT AS closing,
        if(n = 0 AND lag(n) OVER timeline > 0, 1, 0) AS lost_salary,
        if(vip < lag(vip) OVER timeline, 1, 0) AS lost_vip,
        if(debits < lag(debits, 1, 0) OVER timeline, 1, 0) AS fewer_debits,
        if((t - lag(t) OVER timeline) / nullif(lag(t) OVER timeline, 0) < -0.5, 1, 0) AS quiet,
        (ctarjeta_visa = 0 AND lag(ctarjeta_visa) OVER timeline > 0)
            OR (ctarjeta_master = 0 AND lag(ctarjeta_master) OVER timeline > 0)
            OR (ccuenta_corriente = 0 AND lag(ccuenta_corriente) OVER timeline > 0) AS lost_product
    FROM terms JOIN with_nulls USING (numero_de_cliente, foto_mes)
    WINDOW timeline AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
)
SELECT numero_de_cliente, foto_mes,
    fewer_products + 2 * fewer_products * fewer_before + if(balance_change < -10000, 2, 0)
        + two_falls + 2 * arrears + 3 * closing + 3 * lost_salary + 2 * lost_vip + fewer_debits
        + 2 * quiet AS score_senales_abandono,
    (
        fewer_products + if(balance_change < 0, 1, 0) + arrears + closing + lost_salary + lost_vip
        >= 3
    )::INT AS tiene_multiples_senales_abandono,
    if(lost_salary = 1 OR lost_product, 1, 0) AS perdio_producto_principal,
    quiet AS caida_actividad_severa
FROM signs
