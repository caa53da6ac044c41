-- uses: events_by_arrival
SELECT
    event_date,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(28, 2) AS purchase_value,
    count(DISTINCT source_file) AS files
FROM events_by_arrival
WHERE on_time OR (event_year = 2024 AND event_month = 1)
GROUP BY ALL
