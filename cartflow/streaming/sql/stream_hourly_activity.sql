-- uses: clean_events
SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS hour_start,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'remove_from_cart') AS removals,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(28, 2) AS revenue
FROM clean_events
GROUP BY ALL
