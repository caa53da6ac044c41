-- uses: score_metrics
SELECT modelo, scored_rows, auc_roc, auc_pr, accuracy, precision, recall, f1
FROM score_metrics
WHERE cohort_month IS NULL
