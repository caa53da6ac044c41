-- uses: category_values
WITH known AS (
    SELECT column_name, split, CASE WHEN bool_or(split = 'train') OVER same_value THEN category_value END AS value
    FROM category_values
    WINDOW same_value AS (PARTITION BY column_name, category_value)
    UNION ALL
    VALUES ('first_category', NULL, NULL), ('first_price_range', NULL, NULL)
), counts AS (
    SELECT
        column_name,
        value AS category_value,
        count(*) FILTER (split = 'train') AS train_rows,
        count(*) FILTER (split = 'test') AS test_rows
    FROM known
    GROUP BY ALL
)
SELECT column_name, (row_number() OVER by_frequency - 1)::INT AS idx, category_value, train_rows, test_rows
FROM counts
WINDOW by_frequency AS (PARTITION BY column_name ORDER BY category_value IS NULL, train_rows DESC, category_value)
