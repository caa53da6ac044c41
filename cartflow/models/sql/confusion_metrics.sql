-- uses: score_metrics
SELECT modelo, tp, fp, fn, tn, accuracy, precision, recall, f1
FROM score_metrics
WHERE cohort_month IS NULL
