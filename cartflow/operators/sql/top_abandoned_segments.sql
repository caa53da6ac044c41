-- uses: segment_abandonment
SELECT
    row_number() OVER (ORDER BY tasa_abandono DESC, category_level_1, brand, rango_precio)::INT AS rank_no,
    category_level_1, tasa_abandono, tasa_conversion, total_carritos
FROM segment_abandonment
WHERE total_carritos > 1000
QUALIFY rank_no <= 15
