-- uses: clean_events
WITH delays AS (
    SELECT
        event_type,
        CASE WHEN source_file_modification_time IS NOT NULL
            THEN greatest(floor((epoch(source_file_modification_time) - epoch(event_ts)) / 86400), 0)::INT
        END AS days_late,
        count(*) AS events
    FROM clean_events
    LEFT JOIN landing_files USING (source_file)
    GROUP BY ALL
)
SELECT *, sum(events) OVER (same_type ORDER BY days_late NULLS LAST) / sum(events) OVER same_type AS arrived_share
FROM delays
WINDOW same_type AS (PARTITION BY event_type)
