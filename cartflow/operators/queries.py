"""Predefined analytical queries over raw events. Each takes a SparkSession and the dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import (
    audits,
    carts,
    cleaning,
    features,
    journeys,
    sketches,
    users,
)
from cartflow.operators.layout import SessionLayout
from cartflow.operators.sessions import summarize_sessions
from cartflow.sources.datasets import LANDING_FILES, RAW_EVENTS


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw events."""
    return cleaning.clean_events(RAW_EVENTS.read(spark, data_dir))


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw events and cast their fields. Malformed values become null."""
    return cleaning.cast_events(RAW_EVENTS.read(spark, data_dir))


def quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw events that pass and fail each quality rule."""
    return audits.count_rule_results(RAW_EVENTS.read(spark, data_dir))


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, valid and dropped rows per file for load reconciliation."""
    return audits.reconcile_files(
        RAW_EVENTS.read(spark, data_dir), LANDING_FILES.read(spark, data_dir)
    )


def repeated_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate events per file to detect redelivered files."""
    return audits.audit_duplicate_events(
        valid_events(spark, data_dir), LANDING_FILES.read(spark, data_dir)
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between event time and landing time for each event type."""
    return audits.arrival_lateness(
        valid_events(spark, data_dir), LANDING_FILES.read(spark, data_dir)
    )


def first_cart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features as of each session's first cart event."""
    return features.first_cart_features(valid_events(spark, data_dir))


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each cart session from the user's prior sessions."""
    return features.user_history(summarize_sessions(valid_events(spark, data_dir)))


def product_cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each carted product was purchased, removed or abandoned."""
    return carts.product_outcomes(valid_events(spark, data_dir))


def abandoned_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items remaining in each abandoned cart, for use in cart reminders."""
    return carts.abandoned_items(valid_events(spark, data_dir))


def cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products from each abandoned cart that the user purchased within seven days."""
    return carts.recovered_carts(valid_events(spark, data_dir))


def cart_to_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag and price change between add-to-cart and purchase."""
    return carts.purchase_lags(valid_events(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many users in each monthly cohort return and purchase in later months."""
    return users.compute_cohort_retention(valid_events(spark, data_dir))


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events into visits at inactivity gaps of over 30 minutes, regardless of session tokens."""
    return users.sessionize_visits(valid_events(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of user ids connected by shared session tokens."""
    return users.find_linked_user_groups(valid_events(spark, data_dir))


def compute_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of an eventual purchase from each category and funnel stage."""
    return journeys.compute_purchase_probabilities(valid_events(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles by category, separately for purchased and removed products."""
    return sketches.estimate_price_quantiles(valid_events(spark, data_dir))


def approx_most_removed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that each account for at least 0.5% of all cart removals."""
    return sketches.find_most_removed_products(valid_events(spark, data_dir))
