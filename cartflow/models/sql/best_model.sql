-- uses: auc_metrics
SELECT modelo, auc_roc
FROM auc_metrics
WHERE auc_roc IS NOT NULL
ORDER BY round(auc_roc, 12) DESC, modelo <> 'Logistic Regression', modelo
LIMIT 1
