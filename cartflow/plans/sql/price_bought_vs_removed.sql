-- uses: clean_events
-- The mean is rounded half up to millionths and then to cents, in whole numbers.
SELECT * EXCLUDE (millionths), (((millionths + 5000) // 10000)::BIGINT * 0.01)::DECIMAL(19, 2) AS precio_promedio
FROM (
    SELECT
        event_type,
        category_level_1,
        rango_precio,
        count(*) AS total_eventos,
        ((sum(price) * 2000000)::HUGEINT + count(*)) // (2 * count(*)) AS millionths
    FROM clean_events
    WHERE event_type NOT IN ('view', 'cart')
    GROUP BY ALL
)
