-- uses: clean_events
SELECT clean_events.*, coalesce(source_file_modification_time < TIMESTAMPTZ '2024-02-01 00:00:00+00', false) AS on_time
FROM clean_events
LEFT JOIN landing_files USING (source_file)
