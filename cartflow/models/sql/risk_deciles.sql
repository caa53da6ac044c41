-- uses: usable_scores
WITH placed AS (
    SELECT *, (1 + 10 * (rank() OVER (model ORDER BY probability DESC) - 1) // count(*) OVER model)::INT AS decile
    FROM usable_scores
    WINDOW model AS (PARTITION BY modelo)
), deciles AS (
    SELECT
        modelo,
        decile,
        count(*) AS sessions,
        count(*) FILTER (abandoned) AS abandoned,
        avg(probability) AS mean_probability
    FROM placed
    GROUP BY ALL
)
SELECT
    *,
    abandoned / sessions AS abandonment_rate,
    sum(abandoned) OVER (model ORDER BY decile) / greatest(sum(abandoned) OVER model, 1) AS cumulative_recall
FROM deciles
WINDOW model AS (PARTITION BY modelo)
