-- The forty best combinations of each report and test month.
WITH entries AS (
    SELECT informe_id, entry.key AS combinacion, entry.value AS months
    FROM (
        SELECT informe_id, unnest(map_entries(
            try_cast(try_cast(documento AS JSON) AS MAP(VARCHAR, JSON))
        )) AS entry
        FROM ensemble_reports
    )
),
monthly AS (
    SELECT informe_id, foto_mes, combinacion, json_extract(months, '$.' || foto_mes) AS figures,
        nullif((figures ->> 'ganancia_media_meseta')::DOUBLE, 'nan') AS ganancia_media_meseta
    FROM (SELECT *, unnest([202106, 202107]) AS foto_mes FROM entries)
)
SELECT informe_id, foto_mes,
    row_number() OVER (
        PARTITION BY informe_id, foto_mes ORDER BY ganancia_media_meseta DESC, combinacion
    )::INT AS puesto,
    combinacion, ganancia_media_meseta, json_extract(figures, 'lista_i')::VARCHAR[] AS modelos
FROM monthly
WHERE ganancia_media_meseta IS NOT NULL
QUALIFY puesto <= 40
