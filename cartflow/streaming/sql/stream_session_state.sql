-- uses: session_rollup
SELECT
    session_id, user_id, session_start, session_end, COLUMNS('_count$'),
    distinct_products, cart_value_events, purchase_value, is_abandoned_cart
FROM session_rollup
