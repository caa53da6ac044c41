-- uses: clean_events
SELECT
    session_id,
    user_id,
    product_id,
    count(*) FILTER (event_type = 'cart') - count(*) FILTER (event_type = 'remove_from_cart') AS quantity,
    max(event_ts) FILTER (event_type = 'cart') AS last_cart_ts,
    last(price ORDER BY event_ts, price) FILTER (event_type = 'cart') AS unit_price,
    (quantity * unit_price)::DECIMAL(28, 2) AS item_value
FROM clean_events
WHERE session_id NOT IN (SELECT session_id FROM clean_events WHERE event_type = 'purchase')
GROUP BY session_id, user_id, product_id
HAVING quantity > 0
