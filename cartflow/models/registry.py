"""Model registry: persists fitted models by name and records their evaluation history."""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    current_timestamp,
    lit,
    sort_array,
    transform,
)

from cartflow.models.classifiers import Classifier
from cartflow.sources import files
from cartflow.sources.tables import RUN_HISTORY
from cartflow.sources.warehouse import Warehouse


def require_unused_name(warehouse: Warehouse, name: str) -> None:
    """Raise ``FileExistsError`` if a model with this name exists. Saved models are never overwritten."""
    if files.exists(warehouse.spark, _model_folder(warehouse, name)):
        raise FileExistsError(
            f"There is already a model named {name!r}; store the new one under another name."
        )


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a model and its encodings to a staging path, then rename it once the write completes."""
    require_unused_name(warehouse, name)
    staging_path = _model_folder(warehouse, f"draft-{uuid.uuid4().hex}")
    model.save(staging_path)
    files.rename(warehouse.spark, staging_path, _model_folder(warehouse, name))


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load a saved model by name."""
    model_path = _model_folder(warehouse, name)
    if not files.exists(warehouse.spark, model_path):
        raise FileNotFoundError(
            f"There is no model named {name!r} in {warehouse.location}."
        )
    return PipelineModel.load(model_path)


def describe_runs(spark: SparkSession, classifiers: Sequence[Classifier]) -> DataFrame:
    """Build the ``runs`` DataFrame that ``record_runs`` expects from this library's classifiers."""
    rows = [
        {
            "modelo": classifier.name,
            "run_name": classifier.run_name,
            "params": [
                {"param": param, "setting": str(value)}
                for param, value in classifier.settings.items()
            ],
        }
        for classifier in classifiers
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def record_runs(warehouse: Warehouse, metrics: DataFrame, runs: DataFrame) -> None:
    """Append each row of ``metrics`` to the run history with a unique run id.

    ``runs`` provides the ``run_name`` and ``params`` of each ``modelo``. Parameters are serialized as sorted
    ``param=setting`` pairs joined by ``;``, skipping pairs with a null name or value. ``cohort_month`` is
    null for evaluations that were not limited to one month.
    """
    if "cohort_month" not in metrics.columns:
        metrics = metrics.withColumn("cohort_month", lit(None).cast("string"))
    param_pairs = transform(
        "params", lambda entry: concat(entry["param"], lit("="), entry["setting"])
    )
    history = metrics.join(runs, "modelo", "left").withColumns(
        {
            "run_id": F.uuid(),
            "recorded_at": current_timestamp(),
            "params": concat_ws(";", sort_array(param_pairs)),
        }
    )
    warehouse.append(RUN_HISTORY, history)


def _model_folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.location}/models/{name}"
