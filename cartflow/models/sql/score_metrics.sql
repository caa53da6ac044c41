-- uses: usable_scores
-- Every metric per model and month, and with a null month for each model as a whole.
WITH points AS (
    SELECT
        modelo, cohort_month, probability,
        count(*) FILTER (abandoned) AS hits,
        count(*) FILTER (NOT abandoned) AS misses
    FROM usable_scores
    GROUP BY modelo, probability, ROLLUP (cohort_month)
), curve AS (
    SELECT
        *,
        sum(hits) OVER from_top / nullif(sum(hits) OVER run, 0) AS tpr,
        sum(misses) OVER from_top / nullif(sum(misses) OVER run, 0) AS fpr,
        sum(hits) OVER from_top / sum(hits + misses) OVER from_top AS ppv
    FROM points
    WINDOW run AS (PARTITION BY modelo, cohort_month), from_top AS (run ORDER BY probability DESC)
), strips AS (
    SELECT
        *,
        (fpr - lag(fpr, 1, 0) OVER from_top) * (tpr + lag(tpr, 1, 0) OVER from_top) / 2 AS roc_strip,
        (tpr - lag(tpr, 1, 0) OVER from_top) * (ppv + lag(ppv, 1, ppv) OVER from_top) / 2 AS pr_strip
    FROM curve
    WINDOW from_top AS (PARTITION BY modelo, cohort_month ORDER BY probability DESC)
)
SELECT
    modelo,
    cohort_month,
    sum(hits + misses)::BIGINT AS scored_rows,
    coalesce(sum(hits) FILTER (probability > 0.5), 0)::BIGINT AS tp,
    coalesce(sum(misses) FILTER (probability > 0.5), 0)::BIGINT AS fp,
    sum(hits)::BIGINT - tp AS fn,
    sum(misses)::BIGINT - fp AS tn,
    sum(roc_strip) AS auc_roc,
    CASE WHEN auc_roc IS NOT NULL THEN sum(pr_strip) END AS auc_pr,
    (tp + tn) / scored_rows AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM strips
GROUP BY modelo, cohort_month
