-- uses: parsed_events
SELECT *, list_filter([
    CASE WHEN event_ts IS NULL THEN 'fecha_valida' END,
    CASE WHEN coalesce(event_type, '') NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')
        THEN 'tipo_evento_valido' END,
    CASE WHEN product_id IS NULL THEN 'producto_valido' END,
    CASE WHEN user_id IS NULL THEN 'usuario_valido' END,
    CASE WHEN user_session IS NULL THEN 'sesion_presente' END,
    CASE WHEN coalesce(price, 0) <= 0 THEN 'precio_valido' END
], lambda name: name IS NOT NULL) AS broken
FROM parsed_events
