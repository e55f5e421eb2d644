-- Range, best value and correlation with the gain, per study and setting.
WITH trials AS (
    SELECT estudio, registro_id, ganancia_media_meseta AS gain, params.* FROM tuning_trials
)
SELECT estudio, parametro, count(*) AS n, min(x) AS minimo, max(x) AS maximo,
    first(x ORDER BY gain DESC, registro_id) AS mejor_valor,
    nullif(corr(x, gain), 'nan') AS correlacion
FROM trials UNPIVOT (x FOR parametro IN (COLUMNS(* EXCLUDE (estudio, registro_id, gain))))
WHERE gain IS NOT NULL
GROUP BY estudio, parametro
