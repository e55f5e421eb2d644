-- Text as numbers, with 0 for whatever is none.
WITH cleaned AS (
    SELECT numero_de_cliente, foto_mes,
        replace(regexp_replace(COLUMNS('mobile_app'), '^\s+|\s+$', '', 'g'), ',', '.')
    FROM (SELECT DISTINCT * FROM customer_months)
)
SELECT numero_de_cliente, foto_mes,
    CASE
        WHEN regexp_full_match(
            COLUMNS('mobile_app'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'
        ) AND isfinite(try_cast(COLUMNS('mobile_app') AS DOUBLE))
        THEN try_cast(COLUMNS('mobile_app') AS DOUBLE)
        ELSE 0
    END
FROM cleaned
