SELECT modelo, cohort_month, label_abandonment = 1 AS abandoned, probability
FROM scored_sessions
WHERE label_abandonment IN (0, 1) AND probability BETWEEN 0 AND 1
