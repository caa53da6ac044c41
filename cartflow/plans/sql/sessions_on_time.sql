-- uses: events_by_arrival
SELECT
    session_id,
    count(*) AS event_count,
    bool_or(event_type = 'view') AS has_view,
    bool_or(event_type = 'cart') AS has_cart,
    bool_or(event_type = 'purchase') AS has_purchase,
    strftime(min(event_date), '%Y-%m') AS cohort_month
FROM events_by_arrival
WHERE on_time
GROUP BY ALL
