-- uses: clean_events
SELECT
    source_file,
    count(*) AS valid_rows,
    count(*) FILTER (delivery = 1 AND copy_no = 1) AS new_events,
    count(*) FILTER (delivery > 1 AND copy_no = delivery) AS resent_events,
    count(*) FILTER (copy_no > delivery) AS repeats_in_file
FROM (
    SELECT source_file, rank() OVER same_event AS delivery, row_number() OVER same_event AS copy_no
    FROM clean_events
    LEFT JOIN landing_files USING (source_file)
    WINDOW same_event AS (
        PARTITION BY session_id, event_ts, event_type, product_id, price
        ORDER BY source_file_modification_time NULLS LAST, source_file
    )
)
GROUP BY ALL
