-- uses: score_metrics
SELECT modelo, tp + fn AS positives, fp + tn AS negatives, auc_roc, auc_pr
FROM score_metrics
WHERE cohort_month IS NULL
