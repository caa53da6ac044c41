-- uses: threshold_counts
SELECT modelo, step_no, threshold, wasted / greatest(negatives, 1) AS fpr, found / greatest(positives, 1) AS tpr
FROM threshold_counts
