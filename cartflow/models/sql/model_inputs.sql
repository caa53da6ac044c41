-- uses: class_balance
SELECT
    session_id,
    label_abandonment,
    coalesce(COLUMNS('^duration_|^(view|cart|remove)_count|^distinct_'), 0),
    if(isfinite(avg_event_price), avg_event_price, 0) AS avg_event_price,
    if(isfinite(max_event_price), max_event_price, 0) AS max_event_price,
    if(isfinite(cart_value_events), cart_value_events, 0) AS cart_value_events,
    coalesce(COLUMNS('start_hour|is_weekend'), 0),
    first_category,
    first_price_range,
    weight
FROM cart_sessions
JOIN class_balance USING (label_abandonment)
