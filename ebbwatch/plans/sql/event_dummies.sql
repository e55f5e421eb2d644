-- Whether each economic event had happened.
WITH snapshots AS (SELECT DISTINCT * FROM customer_months)
SELECT numero_de_cliente, foto_mes,
    (foto_mes >= 201908)::INT AS fe_dummy_evento_01,
    (foto_mes >= 201908)::INT AS fe_dummy_evento_02,
    (foto_mes >= 201909)::INT AS fe_dummy_evento_03,
    (foto_mes >= 201910)::INT AS fe_dummy_evento_04,
    (foto_mes >= 201910)::INT AS fe_dummy_evento_05,
    (foto_mes >= 201912)::INT AS fe_dummy_evento_06,
    (foto_mes >= 202003)::INT AS fe_dummy_evento_07,
    (foto_mes >= 202004)::INT AS fe_dummy_evento_08,
    (foto_mes >= 202008)::INT AS fe_dummy_evento_09,
    (foto_mes >= 202009)::INT AS fe_dummy_evento_10,
    (foto_mes >= 202101)::INT AS fe_dummy_evento_11,
    (foto_mes >= 202103)::INT AS fe_dummy_evento_12,
    (foto_mes >= 202108)::INT AS fe_dummy_evento_13
FROM snapshots
