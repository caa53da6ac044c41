-- uses: clean_events
WITH totals AS (
    SELECT
        session_id,
        user_id,
        list(event_ts ORDER BY event_ts) AS times,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'remove_from_cart') AS removals,
        coalesce(list(price) FILTER (event_type = 'cart'), []) AS carted,
        coalesce(list(price) FILTER (event_type = 'purchase'), []) AS bought,
        list(product_id) AS products,
        list(category_id) AS categories,
        list(brand) AS brands,
        list(price) AS prices,
        first([category_level_1, rango_precio] ORDER BY event_ts, product_id, category_level_1, rango_precio)
            AS first_touch
    FROM clean_events
    GROUP BY ALL
)
SELECT
    session_id,
    user_id,
    times[1] AS session_start,
    times[-1] AS session_end,
    (epoch(session_end) - epoch(session_start))::BIGINT AS duration_seconds,
    len(times) AS event_count,
    views AS view_count,
    len(carted) AS cart_count,
    removals AS remove_count,
    len(bought) AS purchase_count,
    list_unique(products)::BIGINT AS distinct_products,
    list_unique(categories)::BIGINT AS distinct_categories,
    list_unique(brands)::BIGINT AS distinct_brands,
    ((((list_sum(prices) * 2000000)::HUGEINT + event_count) // (2 * event_count))::DECIMAL(30, 0) * 0.000001)
        ::DECIMAL(22, 6) AS avg_event_price,
    list_max(prices) AS max_event_price,
    coalesce(list_sum(carted), 0)::DECIMAL(28, 2) AS cart_value_events,
    coalesce(list_sum(bought), 0)::DECIMAL(28, 2) AS purchase_value,
    views > 0 AS has_view,
    cart_count > 0 AS has_cart,
    purchase_count > 0 AS has_purchase,
    has_cart AND NOT has_purchase AS is_abandoned_cart,
    first_touch[1] AS first_category,
    first_touch[2] AS first_price_range,
    hour(timezone('UTC', session_start))::INT AS start_hour,
    isodow(timezone('UTC', session_start)) >= 6 AS is_weekend,
    strftime(timezone('UTC', session_start), '%Y-%m') AS cohort_month
FROM totals
