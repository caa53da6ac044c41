-- uses: clean_events
WITH users AS (
    SELECT user_id, min(event_date) AS first_day, strftime(first_day, '%Y-%m') AS first_month
    FROM clean_events
    GROUP BY user_id
)
SELECT
    first_month,
    date_diff('month', first_day, event_date)::INT AS months_since,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
    (20000 * active_users + cohort_users) // nullif(2 * cohort_users, 0) / 10000 AS retention_rate
FROM clean_events
JOIN users USING (user_id)
JOIN (SELECT first_month, count(*) AS cohort_users FROM users GROUP BY ALL) USING (first_month)
GROUP BY first_month, months_since, cohort_users
