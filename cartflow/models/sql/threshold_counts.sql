-- uses: usable_scores
SELECT
    modelo,
    step_no,
    step_no * (1::DOUBLE / 39) AS threshold,
    count(*) FILTER (abandoned) AS positives,
    count(*) FILTER (NOT abandoned) AS negatives,
    count(*) FILTER (abandoned AND probability >= step_no * (1::DOUBLE / 39)) AS found,
    count(*) FILTER (NOT abandoned AND probability >= step_no * (1::DOUBLE / 39)) AS wasted
FROM (SELECT *, unnest(range(40))::INT AS step_no FROM usable_scores)
GROUP BY modelo, step_no
