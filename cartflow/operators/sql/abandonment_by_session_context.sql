-- uses: session_rollup
SELECT
    dimension,
    dimension_value,
    count(*) AS sessions,
    count(*) FILTER (has_cart) AS with_cart,
    count(*) FILTER (is_abandoned_cart) AS abandoned,
    (20000 * abandoned + with_cart) // nullif(2 * with_cart, 0) / 10000 AS abandonment_rate,
    coalesce(sum(cart_value_events) FILTER (is_abandoned_cart), 0) AS abandoned_value
FROM (
    SELECT
        *,
        unnest(['first_category', 'first_price_range', 'start_hour', 'is_weekend']) AS dimension,
        unnest([first_category, first_price_range, start_hour::TEXT, is_weekend::TEXT]) AS dimension_value
    FROM session_rollup
)
GROUP BY dimension, dimension_value
