-- uses: session_rollup
SELECT
    session_id, user_id, session_start, cohort_month, (purchase_count = 0)::INT AS label_abandonment,
    COLUMNS('^duration_|^(event|view|cart|remove)_count|^distinct_'),
    COLUMNS('_event_price$|^cart_value')::DOUBLE,
    start_hour, is_weekend::INT AS is_weekend, first_category, first_price_range
FROM session_rollup
WHERE cart_count > 0
