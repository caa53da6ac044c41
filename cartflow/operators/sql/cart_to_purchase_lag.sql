-- uses: clean_events
SELECT
    bought.session_id,
    bought.user_id,
    bought.product_id,
    bought.event_ts AS purchase_ts,
    bought.price AS purchase_price,
    cart_ts,
    cart_price,
    (epoch(purchase_ts) - epoch(cart_ts))::BIGINT AS lag_seconds,
    (purchase_price - cart_price)::DECIMAL(19, 2) AS price_change
FROM (SELECT * FROM clean_events WHERE event_type = 'purchase') AS bought
ASOF LEFT JOIN (
    SELECT user_id, product_id, event_ts AS cart_ts, max(price) AS cart_price
    FROM clean_events
    WHERE event_type = 'cart'
    GROUP BY ALL
) AS carted ON carted.user_id = bought.user_id AND carted.product_id = bought.product_id AND cart_ts <= event_ts
