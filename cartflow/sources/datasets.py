"""Input Parquet datasets for the built-in queries, located at ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartflow.sources.landing import EVENT_SCHEMA
from cartflow.sources.tables import FEATURES


@dataclass(frozen=True)
class Dataset:
    """A Parquet file or directory with a fixed schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")


# Unprocessed events with their source file name.
RAW_EVENTS = Dataset("raw_events", f"{EVENT_SCHEMA}, source_file string")

# File arrival times; one row per file.
LANDING_FILES = Dataset(
    "landing_files", "source_file string, source_file_modification_time timestamp"
)

# Labelled cart sessions for model training.
CART_SESSIONS = Dataset("cart_sessions", FEATURES.schema)

# Historical model predictions with ground-truth labels.
SCORED_SESSIONS = Dataset(
    "scored_sessions",
    "session_id string, modelo string, cohort_month string, label_abandonment int, probability double",
)

# Training parameters for those models; one row per model.
MODEL_RUNS = Dataset(
    "model_runs",
    "modelo string, run_name string, params array<struct<param: string, setting: string>>",
)
