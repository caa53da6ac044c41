-- uses: sessions_on_time, monthly_conversion
WITH early AS (
    SELECT
        cohort_month,
        count(*) AS sessions,
        count(*) FILTER (has_view) AS viewed,
        count(*) FILTER (has_purchase) AS bought
    FROM sessions_on_time
    GROUP BY ALL
)
SELECT
    cohort_month,
    coalesce(sessions, 0) AS sessions_before,
    coalesce(total_sesiones, 0) AS sessions_after,
    coalesce(bought, 0) AS buying_before,
    coalesce(sesiones_con_compra, 0) AS buying_after,
    (20000 * bought + viewed) // nullif(2 * viewed, 0) / 10000 AS rate_before,
    tasa_conversion_mensual AS rate_after,
    sessions_before > 0 AND (
        sessions_before <> sessions_after OR buying_before <> buying_after OR rate_before IS DISTINCT FROM rate_after
    ) AS restated
FROM early
FULL JOIN monthly_conversion USING (cohort_month)
