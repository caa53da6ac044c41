"""Training and scoring for the logistic regression and random forest abandonment classifiers."""

import math
import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from cartflow.models.encoding import fit_encoder
from cartflow.models.inputs import SEED, class_balance, training_rows, with_hash_split
from cartflow.operators.features import LABEL, NUMERIC_PREDICTORS
from cartflow.runtime import map_concurrently, materialize

DECISION_THRESHOLD = 0.5

MAX_ROWS_PER_TASK = 500_000

# Above this row count, a fit's cache footprint costs more than the overhead of its many short jobs.
LARGE_FIT_ROWS = 500_000

# Run large fits one at a time: concurrent fits would evict each other's cache to disk and reread it at every tree level.
_LARGE_FIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class Classifier:
    """An estimator type and its training settings.

    Training makes many short passes, so using multiple tasks only pays off above ``single_task_rows`` rows.
    """

    name: str
    run_name: str
    estimator: Callable[..., Estimator]
    settings: Mapping[str, object]
    single_task_rows: int

    def with_settings(self, **settings: object) -> "Classifier":
        """Return a copy of this classifier with the given settings overridden."""
        return replace(self, settings={**self.settings, **settings})

    def estimator_for(self, rows: int) -> Estimator:
        """Build an estimator configured for the given row count.

        Caching node ids avoids sending the trees to every task and produces the same forest. However, it re-caches
        one id per row and tree at every level, which spills to disk in a large fit.
        """
        estimator = self.estimator(labelCol=LABEL, **self.settings)
        if (
            isinstance(estimator, RandomForestClassifier)
            and "cacheNodeIds" not in self.settings
        ):
            estimator.setCacheNodeIds(rows <= LARGE_FIT_ROWS)
        return estimator

    def task_count(self, rows: int) -> int:
        """Return the number of training tasks for the given row count, independent of cluster size.

        Task count and task size both grow with the square root of ``rows`` until tasks reach ``MAX_ROWS_PER_TASK``.
        """
        return math.ceil(
            max(math.sqrt(rows / self.single_task_rows), rows / MAX_ROWS_PER_TASK)
        )


class FittedModels(NamedTuple):
    """One fitted model per classifier, and the training row count."""

    models: list[PipelineModel]
    rows: int


LOGISTIC = Classifier(
    name="Logistic Regression",
    run_name="logistic_baseline",
    estimator=LogisticRegression,
    settings={"maxIter": 50, "weightCol": "weight"},
    single_task_rows=50_000,
)
FOREST = Classifier(
    name="Random Forest",
    run_name="random_forest",
    estimator=RandomForestClassifier,
    settings={"numTrees": 100, "maxDepth": 8, "seed": SEED, "weightCol": "weight"},
    single_task_rows=400,
)


def train(features: DataFrame, classifier: Classifier) -> PipelineModel:
    """Fit one classifier and its encoder on the training split of a feature table."""
    return fit(training_rows(features), [classifier]).models[0]


def fit(
    rows: DataFrame,
    classifiers: Sequence[Classifier],
    numeric_cols: Sequence[str] = NUMERIC_PREDICTORS,
) -> FittedModels:
    """Fit each classifier on all the weighted rows, which are encoded, shuffled and materialized only once.

    Random forest sampling depends on row position, so rows are partitioned and sorted by a content hash, with the
    partition count derived from the row count. This makes the model independent of storage layout and cluster size.
    The partitions are coalesced for classifiers that need fewer tasks.
    """
    spark = rows.sparkSession
    row_count = require_both_labels(rows)
    encoder = fit_encoder(rows, numeric_cols)
    row_hash = xxhash64("session_id", "features").alias("place")
    encoded = encoder.transform(rows).select(row_hash, "features", LABEL, "weight")
    num_partitions = max(
        (classifier.task_count(row_count) for classifier in classifiers), default=1
    )
    materialized = materialize(
        encoded.repartition(num_partitions, "place").sortWithinPartitions("place")
    )

    def fit_classifier(classifier: Classifier) -> PipelineModel:
        estimator = classifier.estimator_for(row_count)
        num_tasks = classifier.task_count(row_count)
        train_df = (
            materialized
            if num_tasks == num_partitions
            else materialized.coalesce(num_tasks).sortWithinPartitions("place")
        )
        with _LARGE_FIT_LOCK if row_count > LARGE_FIT_ROWS else nullcontext():
            return PipelineModel(
                [*encoder.stages, estimator.fit(train_df.drop("place"))]
            )

    return FittedModels(map_concurrently(spark, fit_classifier, classifiers), row_count)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the abandonment ``probability`` and the binary ``prediction`` (0 or 1)."""
    return (
        model.transform(features)
        .select(
            *features.columns,
            vector_to_array(col("probability"))[1].alias("probability"),
        )
        .withColumn("prediction", predicts_abandonment().cast("int"))
    )


def predicts_abandonment() -> Column:
    """Return whether ``probability`` exceeds the decision threshold. A value equal to it predicts a purchase."""
    return col("probability") > DECISION_THRESHOLD


def train_and_score(features: DataFrame, classifier: Classifier) -> DataFrame:
    """Train on the training split, then return every session's score and split assignment."""
    scored = score(train(features, classifier), with_hash_split(features))
    return scored.select("session_id", "split", LABEL, "probability", "prediction")


def require_both_labels(rows: DataFrame) -> int:
    """Return the row count, raising ``ValueError`` unless both abandoned and converted sessions are present."""
    label_counts = dict(class_balance(rows).select(LABEL, "sessions").collect())
    if len(label_counts) < 2:
        raise ValueError(
            "Training needs both labels, but the rows hold "
            f"{label_counts.get(1, 0)} abandoned and {label_counts.get(0, 0)} converted sessions."
        )
    return sum(label_counts.values())
