-- uses: predictor_values, session_features
WITH new_values AS (
    FROM (
        SELECT * EXCLUDE (user_id, session_start, cohort_month, event_count, first_category, first_price_range)
        FROM session_features
    )
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (session_id, label_abandonment))))
), pooled AS (
    SELECT feature, value, value AS old_value, NULL AS new_value FROM predictor_values
    UNION ALL
    SELECT feature, value, NULL, value FROM new_values
), shares AS (
    SELECT
        *,
        count(old_value) OVER up_to_value / nullif(count(old_value) OVER whole_feature, 0) AS old_share,
        count(new_value) OVER up_to_value / nullif(count(new_value) OVER whole_feature, 0) AS new_share
    FROM pooled
    WINDOW whole_feature AS (PARTITION BY feature), up_to_value AS (PARTITION BY feature ORDER BY value)
)
SELECT
    feature,
    count(old_value) AS old_rows,
    count(new_value) AS new_rows,
    avg(old_value) AS old_mean,
    avg(new_value) AS new_mean,
    max(abs(old_share - new_share)) AS ks_distance
FROM predictor_slots
LEFT JOIN shares USING (feature)
GROUP BY ALL
