"""Cart outcome analysis: products that were purchased, removed, abandoned or recovered in a later session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, struct, when

from cartflow.functions import utc
from cartflow.functions.events import CART, PURCHASE, REMOVAL, count_events, is_event
from cartflow.functions.ratios import rounded_rate
from cartflow.operators import skew
from cartflow.operators.sessions import SESSION_KEY, summarize_sessions


def product_outcomes(events: DataFrame) -> DataFrame:
    """Count the sessions that carted each product by outcome, in order of precedence: purchased, removed, abandoned."""
    is_purchased = col("purchases") > 0
    is_removed = col("removals") > 0
    return (
        _aggregate_cart_items(events)
        .filter(col("carts") > 0)
        .groupBy("product_id")
        .agg(
            count("*").alias("carted_sessions"),
            count_if(is_purchased).alias("bought"),
            count_if(~is_purchased & is_removed).alias("removed"),
            count_if(~is_purchased & ~is_removed).alias("left_behind"),
            rounded_rate(count_if(~is_purchased), count("*")).alias("unbought_rate"),
        )
    )


def abandoned_items(events: DataFrame) -> DataFrame:
    """Return the remaining cart items of sessions with no purchase, valued at the latest add-to-cart price."""
    cart_items = skew.aggregate_over_group(
        _aggregate_cart_items(events),
        keys=["session_id"],
        spread_by=["product_id"],
        session_purchases=skew.total("purchases"),
    )
    quantity = col("carts") - col("removals")
    return cart_items.filter((col("session_purchases") == 0) & (quantity > 0)).select(
        *SESSION_KEY,
        "product_id",
        quantity.alias("quantity"),
        col("last_cart.event_ts").alias("last_cart_ts"),
        col("last_cart.price").alias("unit_price"),
        (quantity * col("last_cart.price")).cast("decimal(28,2)").alias("item_value"),
    )


def recovered_carts(
    events: DataFrame, within_seconds: int = 7 * utc.SECONDS_PER_DAY
) -> DataFrame:
    """For each abandoned cart, count products purchased within ``within_seconds`` and find the first recovery time.

    Each carted product looks up only the user's next purchase of it, which avoids joining carts to
    purchases. The timeline is sorted newest first, with carts before purchases on ties, so a purchase
    in the same second as the session end is excluded.
    """
    abandoned_sessions = (
        summarize_sessions(events)
        .filter("is_abandoned_cart")
        .select("session_id", "session_end")
    )
    carted_products = (
        events.filter(is_event(CART))
        .select(*SESSION_KEY, "product_id")
        .distinct()
        .join(skew.broadcast_if_small(abandoned_sessions), "session_id")
        .select(
            *SESSION_KEY,
            "product_id",
            col("session_end").alias("moment"),
            lit(False).alias("bought"),
        )
    )
    purchases = events.filter(is_event(PURCHASE)).select(
        "user_id",
        "product_id",
        col("event_ts").alias("moment"),
        lit(True).alias("bought"),
    )
    timeline = skew.aggregate_preceding_rows(
        carted_products.unionByName(purchases.distinct(), allowMissingColumns=True),
        keys=["user_id", "product_id"],
        order=[desc("moment"), "bought"],
        next_purchase=skew.smallest(when(col("bought"), col("moment"))),
    )
    recovery_ts = when(
        utc.seconds_between("moment", "next_purchase") <= within_seconds,
        col("next_purchase"),
    )
    return (
        timeline.filter(~col("bought"))
        .groupBy(*SESSION_KEY, col("moment").alias("session_end"))
        .agg(
            count("*").alias("carted_products"),
            count(recovery_ts).alias("recovered_products"),
            F.min(recovery_ts).alias("recovered_at"),
        )
    )


def purchase_lags(events: DataFrame) -> DataFrame:
    """For each purchase, compute the lag and price change since the user last added that product to a cart."""
    timeline = skew.aggregate_preceding_rows(
        events.filter(is_event(CART, PURCHASE))
        .groupBy(
            *SESSION_KEY,
            "product_id",
            "event_ts",
            "price",
            is_event(PURCHASE).alias("bought"),
        )
        .agg(count("*").alias("copies")),
        keys=["user_id", "product_id"],
        order=["event_ts", "bought"],
        cart=skew.largest(when(~col("bought"), struct("event_ts", "price"))),
    )
    distinct_purchases = timeline.filter("bought").select(
        *SESSION_KEY,
        "product_id",
        col("event_ts").alias("purchase_ts"),
        col("price").alias("purchase_price"),
        col("cart.event_ts").alias("cart_ts"),
        col("cart.price").alias("cart_price"),
        utc.seconds_between("cart.event_ts", "event_ts").alias("lag_seconds"),
        (col("price") - col("cart.price")).alias("price_change"),
        "copies",
    )
    return skew.repeat_rows(distinct_purchases, "copies")


def _aggregate_cart_items(events: DataFrame) -> DataFrame:
    """Aggregate cart, removal and purchase events to one row per session and product."""
    return (
        events.filter(is_event(CART, REMOVAL, PURCHASE))
        .groupBy(*SESSION_KEY, "product_id")
        .agg(
            count_events(CART).alias("carts"),
            count_events(REMOVAL).alias("removals"),
            count_events(PURCHASE).alias("purchases"),
            F.max(when(is_event(CART), struct("event_ts", "price"))).alias("last_cart"),
        )
    )
