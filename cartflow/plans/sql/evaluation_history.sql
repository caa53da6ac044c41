-- uses: score_metrics
SELECT
    modelo,
    cohort_month,
    run_name,
    coalesce(array_to_string(list_sort([entry.param || '=' || entry.setting FOR entry IN params]), ';'), '') AS params,
    auc_roc, auc_pr, accuracy, precision, recall, f1
FROM score_metrics
LEFT JOIN model_runs USING (modelo)
WHERE cohort_month IS NOT NULL
