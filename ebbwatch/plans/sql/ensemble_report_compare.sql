-- Each reported combination's plateau gains of both test months.
WITH entries AS (
    SELECT informe_id, entry.key AS combinacion, entry.value AS months
    FROM (
        SELECT informe_id, unnest(map_entries(
            try_cast(try_cast(documento AS JSON) AS MAP(VARCHAR, JSON))
        )) AS entry
        FROM ensemble_reports
    )
)
SELECT informe_id, combinacion,
    nullif((months ->> '$.202106.ganancia_media_meseta')::DOUBLE, 'nan') AS ganancia_202106,
    nullif((months ->> '$.202107.ganancia_media_meseta')::DOUBLE, 'nan') AS ganancia_202107
FROM entries
