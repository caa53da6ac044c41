-- uses: clean_events, session_rollup
WITH views AS (
    SELECT session_id, min(event_ts) AS view_ts FROM clean_events WHERE event_type = 'view' GROUP BY ALL
), carts AS (
    SELECT session_id, min(event_ts) AS cart_ts
    FROM clean_events JOIN views USING (session_id)
    WHERE event_type = 'cart' AND event_ts >= view_ts
    GROUP BY ALL
), purchases AS (
    SELECT session_id, min(event_ts) AS purchase_ts
    FROM clean_events JOIN carts USING (session_id)
    WHERE event_type = 'purchase' AND event_ts >= cart_ts
    GROUP BY ALL
)
SELECT
    cohort_month,
    count(*) AS sessions,
    count(view_ts) AS viewed,
    count(cart_ts) AS then_carted,
    count(purchase_ts) AS then_bought,
    (20000 * then_carted + viewed) // nullif(2 * viewed, 0) / 10000 AS cart_rate,
    (20000 * then_bought + then_carted) // nullif(2 * then_carted, 0) / 10000 AS purchase_rate
FROM session_rollup
LEFT JOIN views USING (session_id)
LEFT JOIN carts USING (session_id)
LEFT JOIN purchases USING (session_id)
GROUP BY cohort_month
