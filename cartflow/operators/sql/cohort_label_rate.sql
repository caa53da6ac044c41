-- uses: session_features
SELECT cohort_month, count(*) AS sessions, avg(label_abandonment) AS abandonment_rate
FROM session_features
GROUP BY ALL
ORDER BY ALL
