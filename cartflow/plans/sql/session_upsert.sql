-- uses: events_by_arrival, session_rollup
SELECT *
FROM session_rollup
JOIN (
    SELECT
        session_id,
        CASE WHEN bool_and(on_time) THEN 'unchanged' WHEN bool_or(on_time) THEN 'updated' ELSE 'inserted' END
            AS last_change
    FROM events_by_arrival
    GROUP BY ALL
) USING (session_id)
