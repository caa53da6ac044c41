-- uses: clean_events
WITH known AS (
    SELECT
        *,
        min(event_ts) FILTER (event_type = 'cart') OVER whole_session AS first_cart_ts,
        (NOT bool_or(event_type = 'purchase') OVER whole_session)::INT AS label_abandonment
    FROM clean_events
    WINDOW whole_session AS (PARTITION BY session_id)
    QUALIFY event_type <> 'purchase' AND event_ts <= first_cart_ts
)
SELECT
    session_id,
    user_id,
    first_cart_ts,
    label_abandonment,
    max(epoch(first_cart_ts) - epoch(event_ts))::BIGINT AS duration_seconds,
    count(*) FILTER (event_type = 'view') AS view_count,
    count(*) FILTER (event_type = 'cart') AS cart_count,
    count(*) FILTER (event_type = 'remove_from_cart') AS remove_count,
    count(DISTINCT product_id) AS distinct_products,
    count(DISTINCT category_id) AS distinct_categories,
    count(DISTINCT brand) AS distinct_brands,
    ((sum(price) * 2000000)::HUGEINT + count(*)) // (2 * count(*)) / 1000000 AS avg_event_price,
    max(price)::DOUBLE AS max_event_price,
    (sum(price) FILTER (event_type = 'cart'))::DOUBLE AS cart_value_events,
    arg_min(event_hour, event_ts) AS start_hour,
    (isodow(min(event_date)) >= 6)::INT AS is_weekend,
    first(category_level_1 ORDER BY event_ts, product_id, category_level_1) AS first_category,
    first(rango_precio ORDER BY event_ts, product_id, category_level_1, rango_precio) AS first_price_range
FROM known
GROUP BY ALL
