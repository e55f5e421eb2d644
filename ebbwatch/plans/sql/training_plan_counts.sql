-- The size of each plan's training set, and whether it leaks the future.
WITH later AS (
    SELECT numero_de_cliente, foto_mes,
        row_number() OVER (PARTITION BY numero_de_cliente ORDER BY foto_mes DESC) - 1 AS months
    FROM (SELECT DISTINCT numero_de_cliente, foto_mes FROM customer_months)
),
labels AS (
    SELECT numero_de_cliente, foto_mes,
        CASE
            WHEN foto_mes < 202109 AND months = 0 THEN 'BAJA+1'
            WHEN foto_mes < 202108 THEN if(months = 1, 'BAJA+2', 'Continua')
        END AS clase_ternaria
    FROM later
),
listed AS (
    SELECT DISTINCT nombre, mes_objetivo, binaria, unnest(meses_train || [NULL]) AS foto_mes,
        strptime(mes_objetivo::VARCHAR, '%Y%m') - INTERVAL 2 MONTH AS last_known
    FROM training_plans
)
SELECT nombre, mes_objetivo,
    count(DISTINCT foto_mes) AS n_meses,
    count(DISTINCT foto_mes) FILTER (numero_de_cliente IS NULL) AS meses_sin_datos,
    count(clase_ternaria) AS n_filas,
    count(numero_de_cliente) - n_filas AS n_sin_clase,
    count(*) FILTER (clase_ternaria LIKE if(binaria = 2, 'BAJA+2', 'BAJA%')) AS n_positivos,
    coalesce(bool_or(foto_mes > strftime(last_known, '%Y%m')::INT), false) AS fuga
FROM listed LEFT JOIN labels USING (foto_mes)
GROUP BY nombre, mes_objetivo
