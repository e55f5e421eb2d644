-- The customers with more than five months, and the months that they miss.
SELECT numero_de_cliente, count(DISTINCT foto_mes) AS n_meses,
    min(foto_mes) AS primer_mes, max(foto_mes) AS ultimo_mes,
    date_diff('month', strptime(primer_mes::VARCHAR, '%Y%m'), strptime(ultimo_mes::VARCHAR, '%Y%m'))
        + 1 - n_meses AS meses_faltantes
FROM customer_months
GROUP BY numero_de_cliente
HAVING n_meses > 5
