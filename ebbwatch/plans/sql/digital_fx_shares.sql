-- Shares of digital transactions and of savings in dollars.
WITH filled AS (
    SELECT DISTINCT numero_de_cliente, foto_mes,
        coalesce(try_cast(COLUMNS(* EXCLUDE (numero_de_cliente, foto_mes)) AS DOUBLE), 0)
    FROM customer_months
)
SELECT numero_de_cliente, foto_mes,
    (chomebanking_transacciones + cmobile_app_trx)
        / nullif(chomebanking_transacciones + cmobile_app_trx + ccajas_transacciones, 0)
        AS fe_ratio_digitalizacion,
    mcaja_ahorro_dolares / nullif(mcaja_ahorro_dolares + mcaja_ahorro, 0) AS fe_fx_exposure
FROM filled
