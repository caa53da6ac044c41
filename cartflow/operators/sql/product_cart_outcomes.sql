-- uses: clean_events
SELECT
    product_id,
    count(*) AS carted_sessions,
    count(*) FILTER ('purchase' IN types) AS bought,
    count(*) FILTER ('remove_from_cart' IN types AND 'purchase' NOT IN types) AS removed,
    carted_sessions - bought - removed AS left_behind,
    (20000 * (carted_sessions - bought) + carted_sessions) // nullif(2 * carted_sessions, 0) / 10000 AS unbought_rate
FROM (SELECT session_id, product_id, list(DISTINCT event_type) AS types FROM clean_events GROUP BY ALL)
WHERE 'cart' IN types
GROUP BY product_id
