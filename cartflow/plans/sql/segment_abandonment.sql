-- uses: clean_events
WITH counts AS (
    PIVOT clean_events ON event_type IN ('cart' AS carts, 'remove_from_cart' AS removals, 'purchase' AS purchases)
    USING count(*)
    GROUP BY category_level_1, brand, rango_precio
)
SELECT
    * RENAME (carts AS total_carritos, removals AS total_abandonos, purchases AS total_compras),
    (20000 * removals + carts) // nullif(2 * carts, 0) / 10000 AS tasa_abandono,
    (20000 * purchases + carts) // nullif(2 * carts, 0) / 10000 AS tasa_conversion
FROM counts
