"""Calibrate scores biased by class weights into abandonment probabilities using exact isotonic regression."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from cartflow.models.evaluation import filter_valid_scores
from cartflow.operators.features import LABEL
from cartflow.runtime import materialize


def fit_isotonic_calibration(scores: DataFrame) -> DataFrame:
    """Return, per model, the probability bins whose abandonment rates are the best non-decreasing fit to the labels.

    Adjacent bins with non-increasing rates can be pooled in any order, so each range partition of the sorted scores
    is pooled locally first, and only the remaining bins are merged in one task per model. A partition of n rows
    yields at most about n^(2/3) bins, since their rates are distinct fractions.
    """

    def pool_adjacent_violators(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Merge adjacent bins with non-increasing rates. Input must be sorted by model and probability."""
        bins = []
        for batch in batches:
            for model, low, high, sessions, abandoned in zip(
                *batch.to_pydict().values()
            ):
                while (
                    bins
                    and bins[-1][0] == model
                    and bins[-1][4] * sessions >= abandoned * bins[-1][3]
                ):
                    _, low, _, prev_sessions, prev_abandoned = bins.pop()
                    sessions = sessions + prev_sessions
                    abandoned = abandoned + prev_abandoned
                bins.append((model, low, high, sessions, abandoned))
        if bins:
            yield pa.record_batch(list(zip(*bins)), batch.schema)

    points = (
        filter_valid_scores(scores)
        .groupBy(
            "modelo",
            col("probability").alias("min_probability"),
            col("probability").alias("max_probability"),
        )
        .agg(count("*").alias("sessions"), F.sum(LABEL).alias("abandoned"))
    )
    sort_cols = ["modelo", "min_probability"]
    partial_bins = (
        points.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(pool_adjacent_violators, points.schema)
    )
    # Range partition boundaries are sampled, so materialize the partial bins to keep them consistent across reads.
    bins = (
        materialize(partial_bins)
        .repartition("modelo")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(pool_adjacent_violators, points.schema)
    )
    return bins.select(
        "modelo",
        row_number()
        .over(Window.partitionBy("modelo").orderBy("min_probability"))
        .alias("level_no"),
        *points.columns[1:],
        (col("abandoned") / col("sessions")).alias("calibrated_risk"),
    )
