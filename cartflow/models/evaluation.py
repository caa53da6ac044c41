"""Exact, unweighted classification metrics over a table of scores, for any number of models at once.

Scores need ``label_abandonment`` and ``probability`` columns; abandonment is the positive class. Rows
without a valid label or probability are ignored. Metrics are computed separately per ``group_cols`` group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from cartflow.functions.ratios import ratio_or_zero
from cartflow.models.classifiers import LOGISTIC, predicts_abandonment
from cartflow.operators.features import LABEL
from cartflow.operators.skew import aggregate_preceding_rows, total

BY_MODEL = ("modelo",)
BY_MODEL_AND_MONTH = ("modelo", "cohort_month")

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
METRICS = ("auc_roc", "auc_pr", "accuracy", "precision", "recall", "f1")

# A metric this high is implausible for shopper behaviour and indicates label leakage.
LEAKAGE_THRESHOLD = 0.99


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a probability in [0, 1]."""
    return scores.filter(col(LABEL).isin(0, 1) & col("probability").between(0, 1))


def class_counts() -> list[Column]:
    """Return aggregate expressions that count the ``positives`` and ``negatives`` in scored rows."""
    return [
        count_if(col(LABEL) == 1).alias("positives"),
        count_if(col(LABEL) == 0).alias("negatives"),
    ]


def curve_points(scores: DataFrame, group_cols: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return the class counts at each distinct probability, and the cumulative counts at all higher probabilities."""
    return aggregate_preceding_rows(
        filter_valid_scores(scores)
        .groupBy(*group_cols, "probability")
        .agg(*class_counts()),
        keys=group_cols,
        order=[desc("probability")],
        positives_above=total("positives"),
        negatives_above=total("negatives"),
    )


def curve_areas() -> list[Column]:
    """Return aggregate expressions for ``auc_roc`` and ``auc_pr`` over curve points, using the trapezoidal rule.

    Both are null if only one class is present. ROC AUC is summed in integer arithmetic, so equally good models
    tie exactly.
    """
    positives = col("positives")
    negatives = col("negatives")
    prev_tp = col("positives_above")
    prev_predicted_positives = prev_tp + col("negatives_above")
    twice_concordant_pairs = F.sum(
        _widen_count(negatives) * _widen_count(2 * prev_tp + positives)
    )
    twice_total_pairs = _widen_count(F.sum(negatives)) * _widen_count(
        2 * F.sum(positives)
    )

    precision = try_divide(
        prev_tp + positives, prev_predicted_positives + positives + negatives
    )
    prev_precision = coalesce(try_divide(prev_tp, prev_predicted_positives), precision)
    auc_pr = try_divide(
        F.sum(positives * (prev_precision + precision) / 2), F.sum(positives)
    )
    return [
        try_divide(
            twice_concordant_pairs.cast("double"), twice_total_pairs.cast("double")
        ).alias("auc_roc"),
        when(twice_total_pairs > 0, auc_pr).alias("auc_pr"),
    ]


def evaluate(scores: DataFrame, group_cols: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute row and class counts, the confusion matrix and all six metrics per group."""
    cells = [
        F.sum(
            when(
                _predicts_class(prediction), col("positives" if label else "negatives")
            ).otherwise(0)
        ).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    return (
        curve_points(scores, group_cols)
        .groupBy(*group_cols)
        .agg(*cells, *curve_areas())
        .withColumns(threshold_metrics())
        .withColumns(
            {
                "scored_rows": tp + fp + fn + tn,
                "positives": tp + fn,
                "negatives": fp + tn,
            }
        )
    )


def compute_confusion_metrics(
    scores: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 without sorting the scores."""
    cells = [
        count_if((col(LABEL) == label) & _predicts_class(prediction)).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return (
        filter_valid_scores(scores)
        .groupBy(*group_cols)
        .agg(*cells)
        .withColumns(threshold_metrics())
    )


def confusion_shares(
    scores: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return one row per confusion matrix cell, with its share of the group's predictions."""
    cells = [
        struct(
            lit(label).alias(LABEL),
            lit(prediction).alias("prediction"),
            col(name).alias("sessions"),
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return (
        compute_confusion_metrics(scores, group_cols)
        .select(
            *group_cols,
            inline(array(*cells)),
            sum(map(col, CONFUSION_CELLS)).alias("scored_rows")
        )
        .withColumn("share", col("sessions") / col("scored_rows"))
        .drop("scored_rows")
    )


def threshold_metrics() -> dict[str, Column]:
    """Return accuracy, precision, recall and F1 expressions over the ``tp``, ``fp``, ``fn`` and ``tn`` columns."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    return {
        "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
        "precision": precision,
        "recall": recall,
        "f1": ratio_or_zero(2 * precision * recall, precision + recall),
    }


def model_ranking_order() -> list[Column]:
    """Return sort keys that rank models by ROC AUC, with ties going to the simpler logistic model, then by name."""
    return [desc_nulls_last("auc_roc"), col("modelo") != LOGISTIC.name, col("modelo")]


def select_best_model(metrics: DataFrame) -> DataFrame:
    """Select the top-ranked model among those with a non-null ROC AUC."""
    return (
        metrics.filter(col("auc_roc").isNotNull())
        .orderBy(*model_ranking_order())
        .limit(1)
        .select("modelo", "auc_roc")
    )


def check_leakage(scores: DataFrame) -> DataFrame:
    """Compute monthly metrics per model and flag near-perfect results as ``suspect`` for label leakage."""
    auc_roc = col("auc_roc")
    is_near_perfect = (auc_roc >= LEAKAGE_THRESHOLD) | (
        least("precision", "recall") >= LEAKAGE_THRESHOLD
    )
    return (
        evaluate(scores, BY_MODEL_AND_MONTH)
        .select(*BY_MODEL_AND_MONTH, "scored_rows", "auc_roc", "precision", "recall")
        .withColumn("suspect", auc_roc.isNotNull() & is_near_perfect)
    )


def _predicts_class(prediction: int) -> Column:
    return predicts_abandonment() if prediction else ~predicts_abandonment()


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal, since the product of two row counts overflows int64 at a few billion rows."""
    return count.cast("decimal(18,0)")
