-- uses: session_rollup
SELECT
    cohort_month,
    sessions AS total_sesiones,
    viewed AS sesiones_con_vista,
    bought AS sesiones_con_compra,
    (20000 * bought + viewed) // nullif(2 * viewed, 0) / 10000 AS tasa_conversion_mensual
FROM (
    SELECT cohort_month, count(*), count(*) FILTER (has_view), count(*) FILTER (has_purchase)
    FROM session_rollup
    GROUP BY ALL
) AS stages (cohort_month, sessions, viewed, bought)
ORDER BY cohort_month
