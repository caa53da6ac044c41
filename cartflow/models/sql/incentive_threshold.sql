-- uses: threshold_counts
SELECT
    modelo, incentive_cost, step_no, threshold, wasted,
    positives - found AS missed,
    missed + incentive_cost * wasted AS total_cost
FROM (SELECT *, unnest([1, 5, 20]) AS incentive_cost FROM threshold_counts)
QUALIFY row_number() OVER (PARTITION BY modelo, incentive_cost ORDER BY total_cost, threshold DESC) = 1
