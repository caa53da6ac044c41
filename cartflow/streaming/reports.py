"""Reports that are updated incrementally from new events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cartflow.functions import utc
from cartflow.functions.events import activity_totals
from cartflow.operators.audits import count_rule_results
from cartflow.operators.segments import bought_versus_removed, segment_abandonment
from cartflow.sources.tables import (
    HOURLY_ACTIVITY,
    LIVE_PRICES,
    LIVE_SEGMENTS,
    RULE_COUNTS,
)
from cartflow.sources.warehouse import Warehouse
from cartflow.streaming.runner import upsert_into


def keep_rule_counts(received: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert running counts of raw rows that pass and fail each data quality rule."""
    return upsert_into(count_rule_results(received), warehouse, RULE_COUNTS)


def keep_segments(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert abandonment metrics by category, brand and price band."""
    return upsert_into(segment_abandonment(events), warehouse, LIVE_SEGMENTS)


def keep_prices(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert event counts and average prices for purchased and removed products."""
    return upsert_into(bought_versus_removed(events), warehouse, LIVE_PRICES)


def keep_hourly_activity(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert hourly event counts and revenue. Late-arriving events update their event-time hour."""
    hourly_totals = events.groupBy(utc.hour_start("event_ts").alias("hour_start")).agg(
        *activity_totals()
    )
    return upsert_into(hourly_totals, warehouse, HOURLY_ACTIVITY)
