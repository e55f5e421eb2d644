-- Labels by presence in the next two calendar months.
WITH snapshots AS (
    SELECT DISTINCT *, foto_mes // 100 * 12 + foto_mes % 100 AS month FROM customer_months
)
SELECT s.numero_de_cliente, s.foto_mes,
    CASE
        WHEN s.month + 1 <= max(s.month) OVER () AND one.month IS NULL THEN 'BAJA+1'
        WHEN s.month + 2 <= max(s.month) OVER () THEN if(two.month IS NULL, 'BAJA+2', 'Continua')
    END AS clase_ternaria,
    s.mrentabilidad, s.cmobile_app_trx
FROM snapshots s
LEFT JOIN snapshots one ON one.numero_de_cliente = s.numero_de_cliente AND one.month = s.month + 1
LEFT JOIN snapshots two ON two.numero_de_cliente = s.numero_de_cliente AND two.month = s.month + 2
