-- uses: clean_events
WITH RECURSIVE holders AS (
    SELECT DISTINCT user_id, user_session FROM clean_events
), reachable (user_id, other) AS (
    SELECT user_id, user_id FROM holders
    UNION
    SELECT reachable.user_id, sharer.user_id
    FROM reachable
    JOIN holders AS own ON own.user_id = reachable.other
    JOIN holders AS sharer ON sharer.user_session = own.user_session
)
SELECT user_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_users
FROM reachable
GROUP BY user_id
