-- uses: confusion_metrics
SELECT
    modelo,
    unnest([1, 0, 1, 0]) AS label_abandonment,
    unnest([1, 1, 0, 0]) AS prediction,
    unnest([tp, fp, fn, tn]) AS sessions,
    unnest([tp, fp, fn, tn]) / (tp + fp + fn + tn) AS share
FROM confusion_metrics
