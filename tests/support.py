"""Helpers for building test input and comparing results. All e-commerce test data is synthetic."""

import csv
import os
from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartflow.operators.arrivals import Arrivals
from cartflow.operators.cleaning import clean_events
from cartflow.runtime import build_session
from cartflow.sources.datasets import RAW_EVENTS
from cartflow.sources.landing import EVENT_FIELDS
from cartflow.sources.warehouse import Warehouse
from cartflow.streaming.runner import replay

# Base timestamp for test events; falls on a Saturday.
START = datetime(2024, 1, 6, 10, tzinfo=UTC)


def start_session(warehouse_dir: Path, master: str = "local[*]") -> SparkSession:
    """Start a SparkSession in a non-UTC time zone to expose any dependence on the session time zone."""
    spark = build_session(
        master,
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, or skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def timestamp_at(offset_seconds: int) -> datetime:
    return START + timedelta(seconds=offset_seconds)


def make_event(
    event_type: str | None = "view", offset_seconds: int = 0, **overrides: object
) -> dict[str, str | None]:
    """Build a valid raw event ``offset_seconds`` after ``START``, with optional field overrides."""
    row = {
        "event_time": f"{timestamp_at(offset_seconds):%Y-%m-%d %H:%M:%S} UTC",
        "event_type": event_type,
        "product_id": 1,
        "category_id": 10,
        "category_code": "toys.kits",
        "brand": "acme",
        "price": "20.00",
        "user_id": 1,
        "user_session": "a",
        "source_file": "first.csv",
    } | overrides
    return {name: None if value is None else str(value) for name, value in row.items()}


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_raw_events_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), RAW_EVENTS.schema)


def make_clean_events_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return clean_events(make_raw_events_df(spark, *rows))


def write_landing_file(landing_dir: Path, filename: str, rows: list[dict]) -> None:
    landing_dir.mkdir(exist_ok=True)
    with open(landing_dir / filename, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, EVENT_FIELDS, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def collect_states_per_arrival(
    warehouse: Warehouse, job: Callable, batches: list[list[dict]], read_state: Callable
) -> list:
    """Clean and stream each batch through the job, returning the result of ``read_state`` after each one."""
    spark = warehouse.spark
    arrivals = Arrivals.of(*(make_clean_events_df(spark, *rows) for rows in batches))
    return replay(
        spark, arrivals, lambda stream_df: job(stream_df, warehouse), read_state
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars if exactly one column is requested, preserving row order."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns) if columns else df)
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(values(df, *columns))


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean()) / 2


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that columns, types and rows match DuckDB's result, ignoring row order. Only floats use a tolerance."""
    actual, expected = result_df.toArrow(), run_sql(statement, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.select(exact_columns).to_pylist(),
        expected.select(exact_columns).to_pylist(),
    ):
        assert actual_row == expected_row, f"{actual_row} differs from {expected_row}"
    for name in float_columns:
        assert actual[name].is_null() == expected[name].is_null(), name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            1e-9,
            1e-12,
            err_msg=name,
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]
