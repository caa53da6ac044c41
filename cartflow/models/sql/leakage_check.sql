-- uses: score_metrics
SELECT
    modelo, cohort_month, scored_rows, auc_roc, precision, recall,
    auc_roc IS NOT NULL AND (auc_roc >= 0.99 OR (precision >= 0.99 AND recall >= 0.99)) AS suspect
FROM score_metrics
WHERE cohort_month IS NOT NULL
