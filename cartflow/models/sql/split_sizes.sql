-- uses: train_test_split
SELECT
    sides.split,
    count(session_id) AS sessions,
    count(*) FILTER (label_abandonment = 1) AS abandoned,
    count(DISTINCT user_id) AS users,
    avg(label_abandonment) AS abandonment_rate
FROM (VALUES ('all'), ('train'), ('test')) AS sides (split)
LEFT JOIN (SELECT * FROM cart_sessions NATURAL JOIN train_test_split) AS drawn ON sides.split IN ('all', drawn.split)
GROUP BY ALL
