-- Each amount divided by its count, and 0 where the count is 0.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months)
SELECT numero_de_cliente, foto_mes,
    if(ccuenta_corriente = 0, 0, mcuenta_corriente / ccuenta_corriente)
        AS mcuenta_corriente_ccuenta_corriente_ratio,
    if(ccaja_ahorro = 0, 0, mcaja_ahorro / ccaja_ahorro)
        AS mcaja_ahorro_ccaja_ahorro_ratio,
    if(cprestamos_personales = 0, 0, mprestamos_personales / cprestamos_personales)
        AS mprestamos_personales_cprestamos_personales_ratio,
    if(cprestamos_prendarios = 0, 0, mprestamos_prendarios / cprestamos_prendarios)
        AS mprestamos_prendarios_cprestamos_prendarios_ratio,
    if(cprestamos_hipotecarios = 0, 0, mprestamos_hipotecarios / cprestamos_hipotecarios)
        AS mprestamos_hipotecarios_cprestamos_hipotecarios_ratio,
    if(cinversion2 = 0, 0, minversion2 / cinversion2)
        AS minversion2_cinversion2_ratio,
    if(ccuenta_debitos_automaticos = 0, 0,
        mcuenta_debitos_automaticos / ccuenta_debitos_automaticos)
        AS mcuenta_debitos_automaticos_ccuenta_debitos_automaticos_ratio,
    if(ctarjeta_visa_debitos_automaticos = 0, 0,
        mtarjeta_visa_debitos_automaticos / ctarjeta_visa_debitos_automaticos)
        AS mtarjeta_visa_debitos_automaticos_ctarjeta_visa_debitos_automaticos_ratio,
    if(cpagodeservicios = 0, 0, mpagodeservicios / cpagodeservicios)
        AS mpagodeservicios_cpagodeservicios_ratio,
    if(cpagomiscuentas = 0, 0, mpagomiscuentas / cpagomiscuentas)
        AS mpagomiscuentas_cpagomiscuentas_ratio,
    if(ccajeros_propios_descuentos = 0, 0,
        mcajeros_propios_descuentos / ccajeros_propios_descuentos)
        AS mcajeros_propios_descuentos_ccajeros_propios_descuentos_ratio,
    if(ctarjeta_visa_descuentos = 0, 0, mtarjeta_visa_descuentos / ctarjeta_visa_descuentos)
        AS mtarjeta_visa_descuentos_ctarjeta_visa_descuentos_ratio,
    if(ctarjeta_master_descuentos = 0, 0,
        mtarjeta_master_descuentos / ctarjeta_master_descuentos)
        AS mtarjeta_master_descuentos_ctarjeta_master_descuentos_ratio,
    if(ccomisiones_mantenimiento = 0, 0,
        mcomisiones_mantenimiento / ccomisiones_mantenimiento)
        AS mcomisiones_mantenimiento_ccomisiones_mantenimiento_ratio,
    if(ccomisiones_otras = 0, 0, mcomisiones_otras / ccomisiones_otras)
        AS mcomisiones_otras_ccomisiones_otras_ratio,
    if(cforex_buy = 0, 0, mforex_buy / cforex_buy)
        AS mforex_buy_cforex_buy_ratio,
    if(cforex_sell = 0, 0, mforex_sell / cforex_sell)
        AS mforex_sell_cforex_sell_ratio,
    if(ctransferencias_recibidas = 0, 0,
        mtransferencias_recibidas / ctransferencias_recibidas)
        AS mtransferencias_recibidas_ctransferencias_recibidas_ratio,
    if(ctransferencias_emitidas = 0, 0, mtransferencias_emitidas / ctransferencias_emitidas)
        AS mtransferencias_emitidas_ctransferencias_emitidas_ratio,
    if(cextraccion_autoservicio = 0, 0, mextraccion_autoservicio / cextraccion_autoservicio)
        AS mextraccion_autoservicio_cextraccion_autoservicio_ratio,
    if(ccheques_depositados = 0, 0, mcheques_depositados / ccheques_depositados)
        AS mcheques_depositados_ccheques_depositados_ratio,
    if(ccheques_emitidos = 0, 0, mcheques_emitidos / ccheques_emitidos)
        AS mcheques_emitidos_ccheques_emitidos_ratio,
    if(ccheques_depositados_rechazados = 0, 0,
        mcheques_depositados_rechazados / ccheques_depositados_rechazados)
        AS mcheques_depositados_rechazados_ccheques_depositados_rechazados_ratio,
    if(ccheques_emitidos_rechazados = 0, 0,
        mcheques_emitidos_rechazados / ccheques_emitidos_rechazados)
        AS mcheques_emitidos_rechazados_ccheques_emitidos_rechazados_ratio
FROM snapshots
