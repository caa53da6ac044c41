-- Typed fields beside the received row. Of the zone names, only UTC and GMT are known here.
SELECT
    CASE WHEN regexp_full_match(trim(event_time, ' '), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d (UTC|GMT|[+-]\d\d:\d\d)')
        THEN try_strptime(regexp_replace(trim(event_time, ' '), 'UTC|GMT', '+00:00'), '%Y-%m-%d %H:%M:%S %z')
    END AS event_ts,
    lower(trim(event_type, ' ')) AS event_type,
    CASE WHEN regexp_full_match(product_id, '\s*[+-]?[0-9]+\s*')
        THEN TRY_CAST(product_id AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match(category_id, '\s*[+-]?[0-9]+\s*')
        THEN TRY_CAST(category_id AS BIGINT) END AS category_id,
    coalesce(nullif(lower(trim(category_code, ' ')), ''), 'unknown') AS category_code,
    coalesce(nullif(lower(trim(brand, ' ')), ''), 'unknown') AS brand,
    CASE WHEN regexp_full_match(price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN TRY_CAST(price AS DECIMAL(18, 2)) END AS price,
    CASE WHEN regexp_full_match(user_id, '\s*[+-]?[0-9]+\s*')
        THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
    nullif(trim(user_session, ' '), '') AS user_session,
    source_file,
    received
FROM raw_events AS received
