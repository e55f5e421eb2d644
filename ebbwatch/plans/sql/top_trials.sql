-- The five best trials of each study.
SELECT estudio,
    row_number() OVER (PARTITION BY estudio ORDER BY ganancia_media_meseta DESC, registro_id)::INT
        AS puesto,
    registro_id, trial_number, ganancia_media_meseta, best_iter_trial, params.*,
    len(configuracion.semilla)::INT AS n_semillas
FROM tuning_trials
WHERE ganancia_media_meseta IS NOT NULL
QUALIFY puesto <= 5
