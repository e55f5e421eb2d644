-- Changes of VIP status, fees, discounts and premium services.
WITH filled AS (
    SELECT DISTINCT numero_de_cliente, foto_mes,
        coalesce(try_cast(COLUMNS(* EXCLUDE (numero_de_cliente, foto_mes)) AS DOUBLE), 0)
    FROM customer_months
),
terms AS (
    SELECT *,
        mcajeros_propios_descuentos + mtarjeta_visa_descuentos + mtarjeta_master_descuentos AS d
    FROM filled
),
statuses AS (SELECT DISTINCT numero_de_cliente, foto_mes, cliente_vip AS vip FROM customer_months)
SELECT numero_de_cliente, foto_mes,
    if(vip IS NULL, NULL, coalesce(vip::BIGINT - lag(vip) OVER timeline, 0)) AS delta_status_vip,
    if(mrentabilidad > 0, mcomisiones / mrentabilidad, NULL) AS ratio_comisiones_vs_rentabilidad,
    d AS descuentos_totales,
    d - lag(d, 1, 0) OVER timeline AS delta_descuentos_totales,
    if(mcomisiones > 0, d / mcomisiones, NULL) AS ratio_descuentos_vs_comisiones,
    mcomisiones_mantenimiento - lag(mcomisiones_mantenimiento, 1, 0) OVER timeline
        AS delta_comisiones_mantenimiento,
    (cforex + ccaja_seguridad + cseguro_vida + cseguro_auto + cseguro_vivienda)::BIGINT
        AS uso_servicios_premium
FROM terms JOIN statuses USING (numero_de_cliente, foto_mes)
WINDOW timeline AS (PARTITION BY numero_de_cliente ORDER BY foto_mes)
