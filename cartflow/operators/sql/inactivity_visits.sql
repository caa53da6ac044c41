-- uses: clean_events
WITH pauses AS (
    SELECT *, epoch(event_ts) - lag(epoch(event_ts)) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
    FROM clean_events
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit_no
    FROM pauses
)
SELECT
    user_id,
    visit_no,
    min(event_ts) AS visit_start,
    max(event_ts) AS visit_end,
    count(*) AS event_count,
    count(DISTINCT session_id) AS source_sessions,
    bool_or(event_type = 'cart') AND NOT bool_or(event_type = 'purchase') AS is_abandoned_cart
FROM numbered
GROUP BY ALL
