-- uses: predictor_values
SELECT
    feature,
    count(*) FILTER (is_missing) AS missing,
    avg(value) FILTER (label_abandonment = 1) AS mean_abandoned,
    avg(value) FILTER (label_abandonment = 0) AS mean_converted,
    nullif(corr(value, label_abandonment), 'NaN') AS label_correlation
FROM predictor_slots
LEFT JOIN predictor_values USING (feature)
GROUP BY ALL
