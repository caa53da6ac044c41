-- uses: clean_events
SELECT
    session_id, user_id, product_id,
    event_ts AS cart_ts,
    count(*) AS cart_events,
    sum(price)::DECIMAL(28, 2) AS cart_value
FROM clean_events AS carted
WHERE event_type = 'cart' AND NOT EXISTS (
    SELECT 1
    FROM clean_events AS bought
    WHERE bought.event_type = 'purchase'
        AND bought.session_id = carted.session_id
        AND bought.product_id = carted.product_id
        AND epoch(bought.event_ts) - epoch(carted.event_ts) BETWEEN 0 AND 1800
)
GROUP BY ALL
