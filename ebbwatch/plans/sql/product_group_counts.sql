-- How many columns of each product group are above 0.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months)
SELECT numero_de_cliente, foto_mes,
    len(list_filter([UNPACK(try_cast(COLUMNS(
        '^(master|visa)_m(saldototal|consumototal|pagado|limitecompra)$'
    ) AS DOUBLE))], lambda x: x > 0))::INT AS suma_de_master_visa_productos,
    len(list_filter([UNPACK(try_cast(COLUMNS(
        '^m(cuenta_corriente|caja_ahorro|cuentas_saldo)'
    ) AS DOUBLE))], lambda x: x > 0))::INT AS suma_de_cuentas_productos,
    len(list_filter([UNPACK(try_cast(COLUMNS(
        '^m.*tarjeta'
    ) AS DOUBLE))], lambda x: x > 0))::INT AS suma_de_tarjetas_productos,
    len(list_filter([UNPACK(try_cast(COLUMNS(
        '^m.*prest'
    ) AS DOUBLE))], lambda x: x > 0))::INT AS suma_de_prestamos_productos,
    len(list_filter([UNPACK(try_cast(COLUMNS(
        '^m(plazo_fijo|inversion)'
    ) AS DOUBLE))], lambda x: x > 0))::INT AS suma_de_inversiones_productos,
    len(list_filter([UNPACK(try_cast(COLUMNS(
        '^t'
    ) AS DOUBLE))], lambda x: x > 0))::INT AS suma_de_digitales_productos,
    len(list_filter([UNPACK(try_cast(COLUMNS(
        '^m(pago|cuenta_debitos|forex|transferencias|extraccion|cheques_[a-z]+$|cajeros)'
    ) AS DOUBLE))], lambda x: x > 0))::INT AS suma_de_servicios_productos,
    len(list_filter([UNPACK(try_cast(COLUMNS(
        'segur'
    ) AS DOUBLE))], lambda x: x > 0))::INT AS suma_de_seguros_productos
FROM snapshots
