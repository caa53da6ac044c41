"""Load audits: data quality results, per-file reconciliation and duplicate detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cartflow.functions import utc
from cartflow.functions.events import PURCHASE, count_events, sum_prices
from cartflow.operators.cleaning import check_rules, quality_rules
from cartflow.operators.skew import broadcast_if_small
from cartflow.runtime import materialize

# Events have no id, so cleaned rows that match on these columns are treated as duplicates.
EVENT_IDENTITY = ("session_id", "event_ts", "event_type", "product_id", "price")


def count_rule_results(raw_events: DataFrame) -> DataFrame:
    """For each quality rule, count the rows that pass it, fail it, and fail only that rule."""
    rule_counts = [
        struct(
            lit(rule_name).alias("rule_name"),
            count_if(rule_name).alias("passed"),
            count_if(~col(rule_name)).alias("failed"),
            count_if(~col(rule_name) & (col("failures") == 1)).alias("failed_only"),
        )
        for rule_name in quality_rules()
    ]
    return (
        check_rules(raw_events)
        .agg(array(*rule_counts).alias("rules"))
        .select(inline("rules"))
    )


def reconcile_files(raw_events: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Count received, valid and dropped rows for every file in the listing or the raw events."""
    file_counts = (
        check_rules(raw_events)
        .groupBy("source_file")
        .agg(
            count("*").alias("received_rows"),
            count_if(col("failures") == 0).alias("valid_rows"),
            count_if(col("failures") > 0).alias("dropped_rows"),
        )
    )
    return (
        _landing_times(file_listing).join(file_counts, "source_file", "full").fillna(0)
    )


def file_lineage(landed_events: DataFrame) -> DataFrame:
    """Return the name, path, size, modification time, load time and row count of each loaded file."""
    return landed_events.groupBy(
        "source_file",
        "source_file_path",
        "source_file_size",
        "source_file_modification_time",
        "processing_timestamp",
    ).agg(count("*").alias("row_count"))


def daily_volume(events: DataFrame) -> DataFrame:
    """Aggregate cleaned events by day: event count, purchase count, purchase value and source file count."""
    return events.groupBy("event_date").agg(
        count("*").alias("event_count"),
        count_events(PURCHASE).alias("purchase_count"),
        sum_prices(PURCHASE).alias("purchase_value"),
        count_distinct("source_file").alias("files"),
    )


def audit_duplicate_events(events: DataFrame, file_listing: DataFrame) -> DataFrame:
    """For each file, count new events, duplicates of events in earlier files, and duplicates within the file.

    Files are ordered by landing time (unlisted files last), then by name. A redelivered file
    has no new events.
    """
    event_counts = materialize(
        events.groupBy(*EVENT_IDENTITY, "source_file").agg(count("*").alias("copies"))
    )
    landing_order = struct(
        isnull("landed_at").alias("unlisted"), "landed_at", "source_file"
    )
    new_event_counts = (
        event_counts.join(
            broadcast_if_small(_landing_times(file_listing)), "source_file", "left"
        )
        .groupBy(*EVENT_IDENTITY)
        .agg(F.min(landing_order)["source_file"].alias("source_file"))
        .groupBy("source_file")
        .agg(count("*").alias("new_events"))
    )
    return (
        event_counts.groupBy("source_file")
        .agg(F.sum("copies").alias("valid_rows"), count("*").alias("different_events"))
        .join(new_event_counts, "source_file", "left")
        .fillna(0)
        .select(
            "source_file",
            "valid_rows",
            "new_events",
            (col("different_events") - col("new_events")).alias("resent_events"),
            (col("valid_rows") - col("different_events")).alias("repeats_in_file"),
        )
    )


def arrival_lateness(events: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Count events by type and landing delay in whole days, with the cumulative share arrived by then.

    Use this to decide how long to wait before treating metrics as final. Events from unlisted files have
    a null ``days_late`` and are counted last in the cumulative share.
    """
    delay_days = floor(
        utc.seconds_between("event_ts", "landed_at") / utc.SECONDS_PER_DAY
    )
    days_late = when(delay_days < 0, 0).otherwise(delay_days)
    event_type_window = Window.partitionBy("event_type")
    cumulative_events = F.sum("events").over(
        event_type_window.orderBy(asc_nulls_last("days_late"))
    )
    return (
        events.join(
            broadcast_if_small(_landing_times(file_listing)), "source_file", "left"
        )
        .groupBy("event_type", days_late.cast("int").alias("days_late"))
        .agg(count("*").alias("events"))
        .withColumn(
            "arrived_share", cumulative_events / F.sum("events").over(event_type_window)
        )
    )


def _landing_times(file_listing: DataFrame) -> DataFrame:
    return file_listing.select(
        "source_file", col("source_file_modification_time").alias("landed_at")
    )
