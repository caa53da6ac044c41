-- uses: predictor_values, category_index
SELECT session_id, slot, feature, value AS feature_value FROM predictor_values
UNION ALL
SELECT session_id, slot, column_name || '_ohe_' || category_value, 1
FROM category_values
JOIN (
    SELECT column_name, category_value, (11 + row_number() OVER (ORDER BY column_name, idx))::INT AS slot
    FROM category_index
    WHERE category_value IS NOT NULL
) USING (column_name, category_value)
