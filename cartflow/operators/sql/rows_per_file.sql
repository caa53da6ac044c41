-- uses: checked_events
SELECT
    source_file,
    source_file_modification_time AS landed_at,
    count(broken) AS received_rows,
    count(*) FILTER (len(broken) = 0) AS valid_rows,
    count(*) FILTER (len(broken) > 0) AS dropped_rows
FROM checked_events
FULL JOIN landing_files USING (source_file)
GROUP BY ALL
