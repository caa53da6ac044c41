"""Pre-training profiling and post-training drift metrics for the numeric predictors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from cartflow.models.inputs import zero_if_missing, is_missing
from cartflow.operators.features import LABEL, NUMERIC_PREDICTORS
from cartflow.operators.skew import aggregate_preceding_rows, total
from cartflow.runtime import create_literal_df


def predictor_profile(features: DataFrame) -> DataFrame:
    """Compute each numeric predictor's missing value count, per-class means and correlation with abandonment."""
    value, label = col("value"), col(LABEL)
    both_have_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    correlation = try_divide(
        covar_pop(value, label), stddev_pop(value) * stddev_pop(label)
    )
    return (
        _unpivot_predictors(features, LABEL)
        .groupBy("feature")
        .agg(
            count_if("was_missing").alias("missing"),
            avg(when(label == 1, value)).alias("mean_abandoned"),
            avg(when(label == 0, value)).alias("mean_converted"),
            when(both_have_variance, correlation).alias("label_correlation"),
        )
    )


def predictor_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare each numeric predictor across two feature tables by its means and exact Kolmogorov-Smirnov distance."""
    datasets = {"old": old_df, "new": new_df}
    old_tagged, new_tagged = (
        df.select(lit(side).alias("side"), *NUMERIC_PREDICTORS)
        for side, df in datasets.items()
    )
    cumulative_counts = aggregate_preceding_rows(
        _unpivot_predictors(old_tagged.unionByName(new_tagged), "side")
        .groupBy("feature", "value")
        .agg(*(count_if(col("side") == side).alias(side) for side in datasets)),
        keys=["feature"],
        order=["value"],
        old_below=total("old"),
        new_below=total("new"),
    )
    predictor_stats = cumulative_counts.groupBy("feature").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in datasets),
        *(
            try_divide(F.sum(col(side) * col("value")), F.sum(side)).alias(
                f"{side}_mean"
            )
            for side in datasets
        ),
    )
    old_cdf, new_cdf = (
        try_divide(col(f"{side}_below") + col(side), f"{side}_rows")
        for side in datasets
    )
    return (
        cumulative_counts.join(broadcast(predictor_stats), "feature")
        .groupBy(*predictor_stats.columns)
        .agg(F.max(F.abs(old_cdf - new_cdf)).alias("ks_distance"))
    )


def _unpivot_predictors(features: DataFrame, id_col: str) -> DataFrame:
    """Unpivot the numeric predictors to long format, imputing missing values with 0.

    A placeholder row per predictor ensures that every predictor appears even when the input is empty.
    """
    placeholders = create_literal_df(features.sparkSession, feature=NUMERIC_PREDICTORS)
    return (
        features.unpivot(id_col, list(NUMERIC_PREDICTORS), "feature", "value")
        .withColumns(
            {"was_missing": is_missing("value"), "value": zero_if_missing("value")}
        )
        .unionByName(placeholders, allowMissingColumns=True)
    )
