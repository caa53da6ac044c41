-- uses: sessions_on_time, session_rollup
SELECT
    session_id,
    whole.user_id,
    early.event_count AS events_before,
    whole.event_count AS events_after,
    CASE WHEN early.has_cart THEN (NOT early.has_purchase)::INT END AS label_before,
    CASE WHEN whole.has_cart THEN (NOT whole.has_purchase)::INT END AS label_after,
    early.cohort_month AS cohort_before,
    whole.cohort_month AS cohort_after
FROM sessions_on_time AS early
JOIN session_rollup AS whole USING (session_id)
WHERE session_id IN (SELECT session_id FROM events_by_arrival WHERE NOT on_time)
