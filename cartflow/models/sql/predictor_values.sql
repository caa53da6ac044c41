-- uses: predictor_slots
SELECT
    session_id,
    label_abandonment,
    feature,
    slot,
    coalesce(isnan(stored), true) AS is_missing,
    CASE WHEN is_missing THEN 0 ELSE stored END AS value
FROM (
    FROM (
        SELECT * EXCLUDE (user_id, session_start, cohort_month, event_count, first_category, first_price_range)
        FROM cart_sessions
    )
    UNPIVOT INCLUDE NULLS (stored FOR feature IN (COLUMNS(* EXCLUDE (session_id, label_abandonment))))
)
JOIN predictor_slots USING (feature)
