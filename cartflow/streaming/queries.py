"""Queries that replay raw events through the streaming jobs. Each takes a SparkSession and the data directory.

Events are delivered in several batches, with the job stopped in between. Each query returns the
final contents of the job's output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cartflow.models.classifiers import FOREST, train
from cartflow.models.registry import load_model, save_model
from cartflow.operators import cleaning
from cartflow.operators.arrivals import split_by_file_name
from cartflow.sources import tables
from cartflow.sources.datasets import CART_SESSIONS, RAW_EVENTS
from cartflow.sources.warehouse import Warehouse
from cartflow.streaming import carts, repeats, reports, risk
from cartflow.streaming.runner import replay

NUM_ARRIVALS = 3


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events from a stream that contains duplicate rows and redelivered files."""
    warehouse = Warehouse.scratch(spark)
    _replay_clean_events(warehouse, data_dir, repeats.keep_unique_events)
    return warehouse.read(tables.UNIQUE_EVENTS)


def _split_into_arrivals(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_file_name(RAW_EVENTS.read(spark, data_dir), NUM_ARRIVALS)


def _replay_clean_events(
    warehouse: Warehouse,
    data_dir: str,
    job: Callable[[DataFrame, Warehouse], DataStreamWriter],
) -> None:
    spark = warehouse.spark
    replay(
        spark,
        _split_into_arrivals(spark, data_dir),
        lambda raw_df: job(cleaning.clean_events(raw_df), warehouse),
    )


def _train_and_reload_forest(
    warehouse: Warehouse, train_df: DataFrame
) -> PipelineModel:
    save_model(warehouse, FOREST.run_name, train(train_df, FOREST))
    return load_model(warehouse, FOREST.run_name)
