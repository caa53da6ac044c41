SELECT
    label_abandonment,
    count(*) AS sessions,
    count(*) / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER () / (2 * count(*)) AS weight
FROM cart_sessions
GROUP BY label_abandonment
