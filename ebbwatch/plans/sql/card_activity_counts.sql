-- How many fields of each card brand are above 0.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months)
SELECT numero_de_cliente, foto_mes,
    len(list_filter([*COLUMNS('visa')], lambda x: x > 0))::INT AS fe_count_prod_visa,
    len(list_filter([*COLUMNS('master')], lambda x: x > 0))::INT AS fe_count_prod_master
FROM snapshots
