-- uses: session_rollup
-- Rates are rounded in whole numbers, because rounding a double can send an exact half down.
SELECT
    sessions AS total_sesiones,
    viewed AS sesiones_con_vista,
    carted AS sesiones_con_carrito,
    bought AS sesiones_con_compra,
    (20000 * carted + viewed) // nullif(2 * viewed, 0) / 10000 AS tasa_view_a_cart,
    (20000 * bought + carted) // nullif(2 * carted, 0) / 10000 AS tasa_cart_a_purchase,
    (20000 * bought + viewed) // nullif(2 * viewed, 0) / 10000 AS tasa_conversion_general
FROM (
    SELECT count(*), count(*) FILTER (has_view), count(*) FILTER (has_cart), count(*) FILTER (has_purchase)
    FROM session_rollup
) AS stages (sessions, viewed, carted, bought)
