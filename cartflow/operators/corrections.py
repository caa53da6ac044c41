"""Compare tables before and after a refresh to detect changes caused by late-arriving events."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cartflow.operators.sessions import SESSION_KEY

# Monthly metrics that can be restated, mapping each alias to its column name.
MONTHLY_METRICS = {
    "sessions": "total_sesiones",
    "buying": "sesiones_con_compra",
    "rate": "tasa_conversion_mensual",
}


def snapshot_sessions(sessions: DataFrame) -> DataFrame:
    """Select the session fields late events can change: event count, label (null without a cart) and cohort month."""
    return sessions.select(
        *SESSION_KEY,
        col("event_count").alias("events"),
        when(col("has_cart"), col("is_abandoned_cart").cast("int")).alias("label"),
        col("cohort_month").alias("cohort"),
    )


def corrected_sessions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the sessions whose event count increased between two ``snapshot_sessions`` results."""
    comparison = _join_versions(before, after, list(SESSION_KEY), "inner")
    return comparison.filter(col("events_after") > col("events_before"))


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the monthly trend and flag previously published months whose metrics changed."""
    metric_columns = [
        col(column).alias(name) for name, column in MONTHLY_METRICS.items()
    ]
    before, after = (
        trend.select("cohort_month", *metric_columns) for trend in (before, after)
    )
    change_flags = [
        ~col(f"{name}_before").eqNullSafe(col(f"{name}_after"))
        for name in MONTHLY_METRICS
    ]
    return (
        _join_versions(before, after, ["cohort_month"], "full")
        .withColumn(
            "restated", col("sessions_before").isNotNull() & reduce(or_, change_flags)
        )
        .fillna(
            0, ["sessions_before", "sessions_after", "buying_before", "buying_after"]
        )
    )


def _join_versions(
    before: DataFrame, after: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    suffixed_columns = [
        col(f"{version}.{name}").alias(f"{name}_{version}")
        for name in before.columns
        if name not in join_keys
        for version in ("before", "after")
    ]
    return (
        before.alias("before")
        .join(after.alias("after"), join_keys, how)
        .select(*join_keys, *suffixed_columns)
    )
