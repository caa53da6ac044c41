SELECT * FROM cart_sessions ORDER BY session_id LIMIT 5
