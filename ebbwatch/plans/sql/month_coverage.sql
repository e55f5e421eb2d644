-- Rows, customers, arrivals and departures of each month.
WITH spans AS (
    SELECT numero_de_cliente, min(foto_mes) AS earliest, max(foto_mes) AS latest
    FROM customer_months
    GROUP BY ALL
)
SELECT foto_mes,
    row_number() OVER (ORDER BY foto_mes)::INT AS orden,
    foto_mes = max(foto_mes) OVER () AS es_ultimo,
    count(*) AS n_filas,
    count(DISTINCT numero_de_cliente) AS n_clientes,
    count(DISTINCT numero_de_cliente) FILTER (foto_mes = earliest) AS n_primeros,
    count(DISTINCT numero_de_cliente) FILTER (foto_mes = latest) AS n_ultimos
FROM customer_months JOIN spans USING (numero_de_cliente)
GROUP BY foto_mes
