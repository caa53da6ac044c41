"""Approximate aggregations using bounded-size sketches, computed in one pass with minimal shuffle."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
)

from cartflow.functions import utc
from cartflow.functions.events import PURCHASE, REMOVAL, is_event
from cartflow.functions.parsing import PRICE_TYPE

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
REACH_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2048
PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# A frequent-items sketch of this size has a per-product count error of at most 0.03% of all rows.
MAX_TRACKED_PRODUCTS = 10_000

MERGE_SALT_BUCKETS = 256


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Return the exact event count and HyperLogLog sketches of users and sessions per day and event type."""
    return events.groupBy("event_date", "event_type").agg(
        count("*").alias("events"),
        hll_sketch_agg("user_id", REACH_SKETCH_BITS).alias("user_sketch"),
        hll_sketch_agg("session_id", REACH_SKETCH_BITS).alias("session_sketch"),
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate monthly and overall distinct users and sessions per event type from ``build_daily_reach_sketches``."""
    periods = array(utc.month_label(col("event_date")), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period", "event_type")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("user_sketch")).alias("users"),
            hll_sketch_estimate(hll_union_agg("session_sketch")).alias("sessions"),
        )
    )


def estimate_price_quantiles(events: DataFrame) -> DataFrame:
    """Estimate price quantiles per category, separately for purchases and removals.

    The sketch stores integer cents, so every quantile is an observed price.
    """
    cents = (col("price") * 100).cast("bigint")
    quantiles = [
        (kll_sketch_get_quantile_bigint("sketch", lit(rank)) * Decimal("0.01"))
        .cast(PRICE_TYPE)
        .alias(name)
        for name, rank in PRICE_QUANTILES.items()
    ]
    return (
        events.filter(is_event(PURCHASE, REMOVAL))
        .groupBy("event_type", "category_level_1", _merge_salt())
        .agg(
            count("*").alias("events"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("event_type", "category_level_1")
        .agg(
            F.sum("events").alias("total_eventos"),
            kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("event_type", "category_level_1", "total_eventos", *quantiles)
    )


def find_most_removed_products(
    events: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return products that account for at least ``min_share`` of all removals, with estimated removal counts.

    The threshold is 10% below ``min_share`` so that underestimates do not cause false negatives.
    """
    threshold = 0.9 * min_share
    max_tracked = lit(max(MAX_TRACKED_PRODUCTS, math.ceil(50 / min_share)))
    merged = (
        events.filter(is_event(REMOVAL))
        .groupBy("event_type", _merge_salt())
        .agg(
            call_function(
                "approx_top_k_accumulate", col("product_id"), max_tracked
            ).alias("sketch"),
            count("*").alias("all_removals"),
        )
        .groupBy("event_type")
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("all_removals").alias("all_removals"),
        )
    )
    top_products = call_function("approx_top_k_estimate", col("sketch"), max_tracked)
    return merged.select(
        inline(top_products).alias("product_id", "removals"), "all_removals"
    ).filter(col("removals") >= col("all_removals") * threshold)


def _merge_salt() -> Column:
    """Return a salt for two-stage aggregation, so no single task merges a sketch from every input partition."""
    return pmod(spark_partition_id(), lit(MERGE_SALT_BUCKETS))
