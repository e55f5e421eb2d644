-- The state of each line of the score files, and the values of the readable ones.
WITH lines AS (
    SELECT archivo, nro_linea, string_split(regexp_replace(texto, '\r$', ''), ',') AS fields
    FROM score_file_lines
),
headers AS (
    SELECT archivo, len(fields) AS width, list_position(fields, 'numero_de_cliente') AS id_at,
        coalesce(list_position(fields, 'Predicted'), list_position(fields, 'predicted')) AS score_at
    FROM lines
    WHERE nro_linea = 1
),
checked AS (
    SELECT archivo, nro_linea, fields[id_at] AS id, fields[score_at] AS score,
        CASE
            WHEN id_at IS NULL OR score_at IS NULL THEN 'bad_header'
            WHEN len(fields) <> width THEN 'field_count'
            WHEN NOT regexp_full_match(id, '[0-9]+')
                OR try_cast(id AS BIGINT) IS NULL THEN 'bad_customer'
            WHEN NOT regexp_full_match(score, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                OR try_cast(score AS DOUBLE) NOT BETWEEN 0 AND 1 THEN 'bad_score'
        END AS fault,
        if(fault IS NULL, id, NULL)::BIGINT AS numero_de_cliente,
        if(fault IS NULL, score, NULL)::DOUBLE AS predicted
    FROM lines LEFT JOIN headers USING (archivo)
    WHERE nro_linea <> 1
)
SELECT archivo, nro_linea, split_part(archivo, '/', 1) AS experimento,
    coalesce(fault, if(nro_linea > min(nro_linea) OVER customer, 'repeat', 'ok')) AS estado,
    numero_de_cliente, predicted
FROM checked
WINDOW customer AS (PARTITION BY archivo, numero_de_cliente)
