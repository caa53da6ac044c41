"""Model explanations: feature importances, coefficients and odds ratios."""

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, stddev, struct, when

from cartflow.models.classifiers import require_both_labels
from cartflow.models.encoding import feature_names
from cartflow.models.inputs import model_inputs
from cartflow.operators.features import LABEL, NUMERIC_PREDICTORS
from cartflow.runtime import create_literal_df, materialize

INTERCEPT = "(intercept)"

_NEWTON_STEPS = 30
_MAX_INT32 = 2**31 - 1


def forest_importance(
    spark: SparkSession, model: PipelineModel, top: int = 10
) -> DataFrame:
    """Rank all features by their share of the forest's impurity reduction and flag the first ``top``."""
    ranking = _rank_features(
        model, model.stages[-1].featureImportances.toArray(), "importancia"
    )
    return spark.createDataFrame(ranking).withColumn(
        f"in_top_{top}", col("rank_no") <= top
    )


def logistic_coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the feature coefficients ranked by magnitude, plus the unranked intercept.

    A positive coefficient raises the odds of abandonment. Coefficients are in each feature's original units, and
    one-hot coefficients are not uniquely identifiable; use ``odds_ratios`` for comparable effect sizes.
    """
    logistic_model = model.stages[-1]
    ranking = _rank_features(model, logistic_model.coefficients.toArray(), "coef")
    intercept = pa.Table.from_pylist(
        [{"feature": INTERCEPT, "coef": logistic_model.intercept}], ranking.schema
    )
    return spark.createDataFrame(pa.concat_tables([ranking, intercept]))


def odds_ratios(features: DataFrame) -> DataFrame:
    """Compute each numeric predictor's odds ratio for an increase of one standard deviation.

    The ratios come from a class-weighted logistic regression on all rows, fitted to convergence.
    Constant predictors are excluded from the fit and get an odds ratio of 1.
    """
    require_both_labels(features)
    inputs = model_inputs(features)
    predictor_stats = inputs.agg(
        *(
            struct(
                avg(name).alias("mean"),
                when(F.min(name) < F.max(name), stddev(name))
                .otherwise(0.0)
                .alias("std_dev"),
            ).alias(name)
            for name in NUMERIC_PREDICTORS
        )
    ).first()
    standardized = {
        name: (col(name) - stats.mean) / stats.std_dev
        for name, stats in predictor_stats.asDict().items()
        if stats.std_dev > 0
    }
    coefficients = dict.fromkeys(NUMERIC_PREDICTORS, 0.0)
    if standardized:
        rows = inputs.select(
            array_to_vector(array(*standardized.values())).alias("features"),
            LABEL,
            "weight",
        )
        coefficients.update(zip(standardized, _fit_coefficients(materialize(rows))))

    return create_literal_df(
        features.sparkSession,
        feature=NUMERIC_PREDICTORS,
        std_dev=[stats.std_dev for stats in predictor_stats],
        effect=list(coefficients.values()),
    ).select("feature", "std_dev", exp("effect").alias("odds_ratio"))


def _fit_coefficients(rows: DataFrame) -> np.ndarray:
    """Fit the coefficients that minimize the weighted log loss.

    Newton's method converges in about ten passes over the data, but can overshoot on extreme values. If it
    does not converge, fall back to L-BFGS, whose line search needs many more passes but cannot diverge.
    """
    column_params = {"labelCol": LABEL, "weightCol": "weight"}
    model = GeneralizedLinearRegression(
        family="binomial", maxIter=_NEWTON_STEPS, tol=1e-9, **column_params
    ).fit(rows)
    if (
        model.summary.numIterations >= _NEWTON_STEPS
        or not np.isfinite(model.coefficients.toArray()).all()
    ):
        model = LogisticRegression(maxIter=_MAX_INT32, tol=1e-15, **column_params).fit(
            rows
        )
    return model.coefficients.toArray()


def _rank_features(
    model: PipelineModel, values: np.ndarray, value_name: str
) -> pa.Table:
    """Rank features by descending absolute value, breaking ties by name. ``values`` has one entry per vector slot."""
    ranked = sorted(
        zip(feature_names(model), values), key=lambda entry: (-abs(entry[1]), entry[0])
    )
    names, values = zip(*ranked)
    return pa.table(
        {
            "feature": names,
            value_name: values,
            "rank_no": np.arange(1, len(names) + 1, dtype="int32"),
        }
    )
