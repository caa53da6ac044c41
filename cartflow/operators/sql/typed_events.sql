-- uses: parsed_events
SELECT * EXCLUDE (received) FROM parsed_events
