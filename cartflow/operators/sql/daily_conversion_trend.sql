-- uses: session_rollup
WITH days AS (
    SELECT
        timezone('UTC', session_start)::DATE AS start_date,
        count(*) AS sessions,
        count(*) FILTER (has_view) AS with_view,
        count(*) FILTER (has_cart) AS with_cart,
        count(*) FILTER (has_purchase) AS with_purchase,
        count(*) FILTER (is_abandoned_cart) AS abandoned
    FROM session_rollup
    GROUP BY ALL
), pooled AS (
    SELECT
        *,
        sum(with_view) OVER trailing_week AS viewed,
        sum(with_cart) OVER trailing_week AS carted,
        sum(with_purchase) OVER trailing_week AS bought,
        sum(abandoned) OVER trailing_week AS lost
    FROM days
    WINDOW trailing_week AS (ORDER BY start_date RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT
    * EXCLUDE (viewed, carted, bought, lost),
    (20000 * bought + viewed) // nullif(2 * viewed, 0) / 10000 AS conversion_7d,
    (20000 * lost + carted) // nullif(2 * carted, 0) / 10000 AS abandonment_7d
FROM pooled
