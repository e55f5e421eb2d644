-- The state of each delivered line, and some cells of the valid ones.
WITH layout AS (
    SELECT row_number() OVER () AS place, column_name, column_type
    FROM (DESCRIBE customer_months)
),
lines AS (
    SELECT *, regexp_replace(texto, '\r$', '') AS line,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM extract_lines
),
cells AS (
    SELECT archivo, nro_linea, place,
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') AS cell
    FROM (
        SELECT archivo, nro_linea, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
        FROM lines
    )
),
parsed AS (
    SELECT archivo, nro_linea, map(list(column_name), list(cell)) AS named,
        count(*) FILTER (cell IS NULL) AS nulls,
        bool_and(CASE
            WHEN cell IS NULL OR column_type = 'VARCHAR' THEN true
            WHEN column_type = 'DOUBLE' THEN isfinite(try_cast(cell AS DOUBLE))
                AND regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            WHEN NOT regexp_full_match(cell, '[+-]?[0-9]+') THEN false
            WHEN column_type = 'INTEGER' THEN try_cast(cell AS INTEGER) IS NOT NULL
            ELSE try_cast(cell AS BIGINT) IS NOT NULL
        END) AS well_formed
    FROM cells JOIN layout USING (place)
    GROUP BY archivo, nro_linea
),
checked AS (
    SELECT archivo, nro_linea, recibido, try_cast(named['foto_mes'] AS INT) AS month,
        CASE
            WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN named['numero_de_cliente'] = 'numero_de_cliente' THEN 'header'
            WHEN len(fields) <> 154 THEN 'field_count'
            WHEN NOT well_formed THEN 'bad_number'
            WHEN named['numero_de_cliente'] IS NOT NULL
                AND regexp_full_match(month::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])') THEN 'ok'
            ELSE 'bad_key'
        END AS estado,
        if(estado = 'ok', named, NULL) AS cell,
        if(estado = 'ok', nulls, NULL)::INT AS null_fields
    FROM lines JOIN parsed USING (archivo, nro_linea)
)
SELECT archivo, nro_linea, estado,
    cell['numero_de_cliente']::BIGINT AS numero_de_cliente,
    cell['foto_mes']::INT AS foto_mes,
    cell['mcuentas_saldo']::DOUBLE AS mcuentas_saldo,
    cell['cmobile_app_trx'] AS cmobile_app_trx,
    null_fields
FROM checked
