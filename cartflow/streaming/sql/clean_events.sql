-- uses: checked_events
SELECT
    * EXCLUDE (source_file, received, broken),
    sha256(trim(received.user_id, ' ') || '|' || user_session) AS session_id,
    string_split(category_code, '.')[1] AS category_level_1,
    string_split(category_code, '.')[2] AS category_level_2,
    ['01_bajo_<10', '02_medio_10_49.99', '03_alto_50_99.99', '04_premium_>=100']
        [1 + (price >= 10)::INT + (price >= 50)::INT + (price >= 100)::INT] AS rango_precio,
    timezone('UTC', event_ts)::DATE AS event_date,
    year(event_date)::INT AS event_year,
    month(event_date)::INT AS event_month,
    hour(timezone('UTC', event_ts))::INT AS event_hour,
    source_file
FROM checked_events
WHERE len(broken) = 0
