"""Cross-session user analytics: cohort retention, inactivity-based sessionization and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    months_between,
    trunc,
)

from cartflow.functions import utc
from cartflow.functions.events import CART, PURCHASE, is_event
from cartflow.functions.ratios import rounded_rate
from cartflow.operators.components import connected_components
from cartflow.operators.skew import broadcast_if_small, aggregate_over_group, total
from cartflow.runtime import materialize


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Group users into cohorts by first active month and compute monthly active users, buyers and retention."""
    user_months = (
        events.groupBy("user_id", trunc("event_date", "month").alias("month"))
        .agg(bool_or(is_event(PURCHASE)).alias("bought"))
        .withColumn("first_seen", F.min("month").over(Window.partitionBy("user_id")))
    )
    cohort_months = user_months.groupBy(
        utc.month_label(col("first_seen")).alias("first_month"),
        months_between("month", "first_seen").cast("int").alias("months_since"),
    ).agg(count("*").alias("active_users"), count_if("bought").alias("buyers"))

    # Every user is active in their first month, so the maximum active user count is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("first_month"))
    return cohort_months.select(
        "first_month",
        "months_since",
        cohort_users.alias("cohort_users"),
        "active_users",
        "buyers",
        rounded_rate("active_users", cohort_users).alias("retention_rate"),
    )


def sessionize_visits(events: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Split each user's events into visits at gaps longer than ``max_gap_seconds``, regardless of session token.

    A gap within a time bucket of that length cannot end a visit. The per-user window therefore runs over
    buckets rather than events, so its size is bounded by the time range.
    """
    time_bucket = utc.time_bucket("event_ts", max_gap_seconds).alias("slot")
    partial_aggregates = materialize(
        events.groupBy("user_id", time_bucket, "session_id").agg(
            F.min("event_ts").alias("first_event"),
            F.max("event_ts").alias("last_event"),
            count("*").alias("event_count"),
            bool_or(is_event(CART)).alias("carted"),
            bool_or(is_event(PURCHASE)).alias("bought"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_seconds = utc.seconds_between(
        lag("last_event").over(user_window), "first_event"
    )
    visit_no = count_if(col("pause") > max_gap_seconds).over(user_window) + 1
    bucket_visits = (
        partial_aggregates.groupBy("user_id", "slot")
        .agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
        )
        .withColumn("pause", gap_seconds)
        .select("user_id", "slot", visit_no.alias("visit_no"))
    )
    return (
        partial_aggregates.join(bucket_visits, ["user_id", "slot"])
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("first_event").alias("visit_start"),
            F.max("last_event").alias("visit_end"),
            F.sum("event_count").alias("event_count"),
            count_distinct("session_id").alias("source_sessions"),
            (bool_or("carted") & ~bool_or("bought")).alias("is_abandoned_cart"),
        )
    )


def find_linked_user_groups(events: DataFrame) -> DataFrame:
    """Assign each user to a group of user IDs that are transitively connected by shared session tokens.

    Users who share a token are linked to its minimum user ID rather than pairwise, which produces the same
    connected components with one edge per user.
    """
    token_users = materialize(events.select("user_session", "user_id").distinct())
    shared_tokens = (
        token_users.groupBy("user_session")
        .agg(F.min("user_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = token_users.join(broadcast_if_small(shared_tokens), "user_session")
    groups = aggregate_over_group(
        connected_components(edges, "user_id", "first_holder").toDF(
            "user_id", "group_id"
        ),
        keys=["group_id"],
        spread_by=["user_id"],
        group_users=total(lit(1)),
    )
    return (
        token_users.select("user_id")
        .distinct()
        .join(groups, "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_users", lit(1)).alias("group_users"),
        )
    )
