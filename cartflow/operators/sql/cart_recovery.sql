-- uses: clean_events, session_rollup
SELECT
    lost.session_id,
    lost.user_id,
    lost.session_end,
    count(DISTINCT carted.product_id) AS carted_products,
    count(DISTINCT bought.product_id) AS recovered_products,
    min(bought.event_ts) AS recovered_at
FROM session_rollup AS lost
JOIN (SELECT DISTINCT session_id, product_id FROM clean_events WHERE event_type = 'cart') AS carted USING (session_id)
LEFT JOIN (SELECT DISTINCT user_id, product_id, event_ts FROM clean_events WHERE event_type = 'purchase') AS bought
    ON bought.user_id = lost.user_id
    AND bought.product_id = carted.product_id
    AND epoch(bought.event_ts) BETWEEN epoch(lost.session_end) + 1 AND epoch(lost.session_end) + 604800
WHERE lost.is_abandoned_cart
GROUP BY ALL
