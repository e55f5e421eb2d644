WITH snapshots AS (
    SELECT DISTINCT * EXCLUDE (tmobile_app, cmobile_app_trx)
    FROM customer_months
    WHERE foto_mes IN (202106, 202107, 202109)
        OR (foto_mes BETWEEN 201901 AND 202002 AND foto_mes <> 201910)
), cells AS (
    SELECT if(foto_mes > 202002, foto_mes, 0) AS period, columna, value
    FROM (SELECT foto_mes, COLUMNS(* EXCLUDE (numero_de_cliente, foto_mes))::DOUBLE FROM snapshots)
    UNPIVOT INCLUDE NULLS (value FOR columna IN (COLUMNS(* EXCLUDE foto_mes)))
), sorted AS (
    SELECT columna, list(value ORDER BY value) FILTER (value IS NOT NULL) AS known
    FROM cells WHERE period = 0 GROUP BY columna
), deciles AS (
    SELECT columna, list_distinct([known[(k * len(known) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM sorted
), counts AS (
    SELECT
        period,
        columna,
        if(
            value IS NULL,
            -1,
            len([e FOR e IN edges IF e < value]) + len([e FOR e IN edges IF e <= value])
        ) AS bin,
        count(*) AS n
    FROM cells JOIN deciles USING (columna)
    GROUP BY ALL
), bins AS (
    SELECT period, columna, unnest(range(-1, 2 * len(edges) + 1)) AS bin
    FROM (SELECT DISTINCT period, columna FROM counts) JOIN deciles USING (columna)
), shares AS (
    SELECT
        period,
        columna,
        bin,
        (coalesce(n, 0) + 0.5) / sum(coalesce(n, 0) + 0.5) OVER (PARTITION BY period, columna) AS p
    FROM bins LEFT JOIN counts USING (period, columna, bin)
)
SELECT
    later.period AS foto_mes,
    columna,
    count(*)::INTEGER AS n_bins,
    sum((later.p - baseline.p) * ln(later.p / baseline.p)) AS psi
FROM shares AS later JOIN shares AS baseline USING (columna, bin)
WHERE later.period > 0 AND baseline.period = 0
GROUP BY ALL
