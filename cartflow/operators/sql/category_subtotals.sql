-- uses: clean_events
SELECT
    (2 - grouping(category_level_1) - grouping(category_level_2))::INT AS depth,
    concat_ws('.', category_level_1, category_level_2) AS category_path,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'remove_from_cart') AS removals,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_id) AS users,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(28, 2) AS revenue
FROM clean_events
GROUP BY ROLLUP (category_level_1, category_level_2)
HAVING grouping(category_level_2) = 1 OR category_level_2 IS NOT NULL
