-- uses: train_test_split
SELECT
    session_id,
    split,
    unnest(['first_category', 'first_price_range']) AS column_name,
    unnest([first_category, first_price_range]) AS category_value
FROM cart_sessions
NATURAL JOIN train_test_split
