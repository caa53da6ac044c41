-- uses: clean_events
SELECT DISTINCT session_id, event_ts, event_type, product_id, price, user_id FROM clean_events
