-- The correlation of each pair of amounts, on the rows where both have a value.
WITH cells AS (
    SELECT numero_de_cliente, foto_mes, name, x
    FROM (SELECT DISTINCT * FROM customer_months)
    UNPIVOT (x FOR name IN (COLUMNS('^(?:m[^a]|ma[^s]|master_m|visa_m).*$')))
),
names AS (SELECT column_name AS name FROM (DESCRIBE customer_months) WHERE column_type = 'DOUBLE'),
observed AS (
    SELECT a.name AS columna_a, b.name AS columna_b, count(*) AS n,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlacion
    FROM cells a JOIN cells b USING (numero_de_cliente, foto_mes)
    WHERE a.name < b.name
    GROUP BY ALL
)
SELECT a.name AS columna_a, b.name AS columna_b, coalesce(n, 0) AS n, correlacion
FROM names a
JOIN names b ON a.name < b.name
LEFT JOIN observed ON observed.columna_a = a.name AND observed.columna_b = b.name
