SELECT unnest(names) AS feature, (generate_subscripts(names, 1) - 1)::INT AS slot
FROM (
    SELECT [
        'duration_seconds', 'view_count', 'cart_count', 'remove_count', 'distinct_products', 'distinct_categories',
        'distinct_brands', 'avg_event_price', 'max_event_price', 'cart_value_events', 'start_hour', 'is_weekend'
    ] AS names
)
