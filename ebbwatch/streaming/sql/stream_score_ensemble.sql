-- The number of members' scores per customer-month, and their mean if all are there.
WITH scores AS (
    SELECT DISTINCT * FROM test_scores WHERE predicted IS NOT NULL
)
SELECT numero_de_cliente, foto_mes, count(*)::INT AS n_modelos,
    if(count(*) = 4, avg(predicted), NULL) AS predicted
FROM scores
WHERE experimento IN ('exp_02', 'exp_03', 'exp_08', 'exp_11')
GROUP BY ALL
