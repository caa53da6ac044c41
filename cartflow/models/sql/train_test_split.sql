SELECT
    session_id,
    label_abandonment,
    CASE WHEN ('0x' || left(sha256('42|' || session_id), 8))::BIGINT < 0.8 * 4294967296 THEN 'train' ELSE 'test' END
        AS split
FROM cart_sessions
