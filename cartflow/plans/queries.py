"""Entry points for jobs that write tables. Each takes a SparkSession and the dataset directory.

Each job writes to a new warehouse in the cluster's shared folder and returns the results read back from it.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartflow.models import evaluation, registry
from cartflow.models.classifiers import FOREST, train
from cartflow.operators import audits, corrections, features, sketches
from cartflow.operators.arrivals import split_at_landing_time
from cartflow.operators.cleaning import clean_events
from cartflow.operators.queries import valid_events
from cartflow.operators.sessions import roll_up_sessions, summarize_sessions
from cartflow.plans import batch_loads, merging
from cartflow.runtime import materialize
from cartflow.sources import tables
from cartflow.sources.datasets import (
    CART_SESSIONS,
    LANDING_FILES,
    MODEL_RUNS,
    RAW_EVENTS,
    SCORED_SESSIONS,
)
from cartflow.sources.warehouse import Warehouse
from cartflow.streaming.runner import replay

# Default reporting cutoff. Files that land at or after this time are treated as late.
DEFAULT_CUTOFF = datetime(2024, 2, 1, tzinfo=UTC)

# Sessions and reports


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the session table."""
    return Warehouse.scratch(spark).publish(
        tables.SESSIONS, roll_up_sessions(valid_events(spark, data_dir))
    )


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the labelled feature table, with one row per session that has a cart."""
    return Warehouse.scratch(spark).publish(
        tables.FEATURES, _build_current_features(spark, data_dir)
    )


def approx_funnel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct users and sessions per funnel stage."""
    daily_sketches = sketches.build_daily_reach_sketches(valid_events(spark, data_dir))
    return sketches.estimate_reach_by_period(
        Warehouse.scratch(spark).publish(tables.DAILY_REACH, daily_sketches)
    )


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw events and return the quarantined rows with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    batch_loads.load_with_quarantine(RAW_EVENTS.read(spark, data_dir), warehouse)
    return warehouse.read(tables.QUARANTINE)


# Late-arriving files


def session_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert sessions from on-time files, then from late files, and return each session with its change type."""
    warehouse = Warehouse.scratch(spark)
    for batch_id, raw_events in enumerate(
        _split_events_at_cutoff(spark, data_dir, cutoff)
    ):
        merging.merge_arrival(clean_events(raw_events), warehouse, batch_id)
    return merging.read_merged_sessions(warehouse)


def backfill_month(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    year: int = 2024,
    month: int = 1,
) -> DataFrame:
    """Backfill only the given month with late-arriving files and return the clean table's daily volumes."""
    on_time_events, _ = _split_events_at_cutoff(spark, data_dir, cutoff)
    warehouse = Warehouse.scratch(spark)
    batch_loads.load_clean_events(on_time_events, warehouse)
    batch_loads.backfill_month(
        RAW_EVENTS.read(spark, data_dir), warehouse, year, month, allow_empty=True
    )
    return audits.daily_volume(warehouse.read(tables.CLEAN_EVENTS))


# Models


def evaluation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly evaluation history, appending the latest month last."""
    warehouse = Warehouse.scratch(spark)
    group_keys = evaluation.BY_MODEL_AND_MONTH
    metrics = materialize(
        evaluation.evaluate(SCORED_SESSIONS.read(spark, data_dir), group_keys)
    )
    is_latest = col("cohort_month") == metrics.agg(F.max("cohort_month")).first()[0]
    for month_filter in (~is_latest, is_latest):
        registry.record_runs(
            warehouse, metrics.filter(month_filter), MODEL_RUNS.read(spark, data_dir)
        )
    return warehouse.read(tables.RUN_HISTORY).select(
        *group_keys, "run_name", "params", *evaluation.METRICS
    )


def _split_events_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return split_at_landing_time(
        RAW_EVENTS.read(spark, data_dir), LANDING_FILES.read(spark, data_dir), cutoff
    )


def _build_current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.session_features(roll_up_sessions(valid_events(spark, data_dir)))
