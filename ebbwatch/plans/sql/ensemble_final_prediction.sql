-- Places by four models' mean probability and by their majority vote.
WITH scores AS (
    SELECT DISTINCT * FROM final_scores WHERE predicted IS NOT NULL
),
merged AS (
    SELECT numero_de_cliente,
        round(avg(predicted) FILTER (tipo = 'proba'), 12) AS pred_proba_mean,
        sum(predicted) FILTER (tipo = 'binaria') AS votes_sum,
        (votes_sum >= 2)::INT AS pred_bin_vote
    FROM scores
    WHERE experimento IN ('exp_02', 'exp_03', 'exp_08', 'exp_11') AND tipo IN ('proba', 'binaria')
    GROUP BY numero_de_cliente
    HAVING count(*) = 8
)
SELECT *,
    row_number() OVER (ORDER BY pred_proba_mean DESC, numero_de_cliente) - 1 AS posicion_proba,
    row_number() OVER (ORDER BY pred_bin_vote DESC, numero_de_cliente) - 1 AS posicion_voto,
    posicion_proba < 11500 AS en_lista_proba,
    posicion_voto < 11500 AS en_lista_voto
FROM merged
