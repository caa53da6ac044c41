"""Track abandoned carts: products added to a cart but not purchased within thirty minutes.

A stream-stream join could not retract a row when its purchase arrives late, and would pair every
cart event for a product with every purchase of it. Events are bucketed into half-hour slots instead.
A cart converts if and only if the last purchase in its slot is at or after the cart event, or the first
purchase in the next slot is within the purchase window, so two timestamps per slot are sufficient.
"""

from collections import deque
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cartflow.functions import utc
from cartflow.functions.events import CART, PURCHASE, is_event
from cartflow.operators.layout import pack_ids, unpack_ids
from cartflow.operators.sessions import SESSION_KEY
from cartflow.operators.skew import broadcast_if_small, filter_by_key_hash, key_hash
from cartflow.runtime import materialize
from cartflow.sources.tables import PURCHASE_SLOTS, ABANDONED_CARTS
from cartflow.sources.upserts import UpsertTable
from cartflow.sources.warehouse import Warehouse
from cartflow.streaming.runner import for_each_batch

PURCHASE_WINDOW_SECONDS = 1800

_SLOT_KEY = ["session_id", "product_id", "slot"]


def keep_unbought_carts(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each cart event immediately, and delete it when a matching purchase arrives."""
    carts_table = UpsertTable(warehouse, ABANDONED_CARTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(
            pack_ids(batch_df)
            .groupBy(*SESSION_KEY, "product_id", "event_type", "event_ts")
            .agg(count("*").alias("cart_events"), F.sum("price").alias("cart_value"))
            .withColumn("slot", _slot("event_ts"))
        )
        new_carts = batch_totals.filter(is_event(CART)).withColumnRenamed(
            "event_ts", "cart_ts"
        )
        new_purchases = _assign_purchase_slots(batch_totals.filter(is_event(PURCHASE)))
        sorted_purchases = unpack_ids(new_purchases).sortWithinPartitions(
            "slot", "session_id"
        )
        warehouse.replace(PURCHASE_SLOTS, sorted_purchases, batch_id=batch_id)

        # Read stored rows only for the affected days, and shuffle only those in the affected slots.
        purchase_keys = (
            warehouse.read(PURCHASE_SLOTS)
            .filter(col("batch_id") == batch_id)
            .select(_SLOT_KEY)
        )
        batch_keys = unpack_ids(new_carts).select(_SLOT_KEY).union(purchase_keys)
        affected_slots = broadcast_if_small(
            batch_keys.select(key_hash(_SLOT_KEY), "slot").distinct()
        )
        slot_ranges = _get_affected_slot_ranges(affected_slots)
        in_range = _any_of(
            col("cart_ts").between(_slot_start(first), _slot_start(last + 1))
            for first, last in slot_ranges
        )
        open_carts = (
            carts_table.as_of(batch_id - 1)
            .filter(in_range)
            .withColumn("slot", _slot("cart_ts"))
        )
        purchases = warehouse.read(PURCHASE_SLOTS).filter(
            _any_of(col("slot").between(*bounds) for bounds in slot_ranges)
        )
        open_carts, purchases = (
            pack_ids(filter_by_key_hash(df, _SLOT_KEY, affected_slots))
            for df in (open_carts, purchases)
        )
        changes = unpack_ids(_build_cart_changes(open_carts, new_carts, purchases))
        carts_table.apply(changes.sortWithinPartitions("cart_ts"), batch_id)

    return for_each_batch(
        events.filter(is_event(CART, PURCHASE)),
        warehouse,
        ABANDONED_CARTS,
        process_batch,
    )


def _get_affected_slot_ranges(slots_df: DataFrame) -> list[tuple[int, int]]:
    """Return the inclusive slot range for each run of consecutive days containing the given slots.

    Only distinct days are collected, so the result size is bounded by the number of calendar days.
    """
    slots_per_day = utc.SECONDS_PER_DAY // PURCHASE_WINDOW_SECONDS
    days = {
        day
        for (day,) in slots_df.select(floor(col("slot") / slots_per_day))
        .distinct()
        .collect()
    }
    start_days, end_days = (
        sorted(day for day in days if day + offset not in days) for offset in (-1, 1)
    )
    return [
        (start * slots_per_day, (end + 1) * slots_per_day - 1)
        for start, end in zip(start_days, end_days)
    ]


def _any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, keeping the expression shallow enough for the query planner."""
    queue = deque([lit(False), *conditions])
    while len(queue) > 1:
        queue.append(queue.popleft() | queue.popleft())
    return queue[0]


def _assign_purchase_slots(purchases: DataFrame) -> DataFrame:
    """Assign each purchase to its own slot and the previous one, then aggregate to two timestamps per slot key."""
    return (
        purchases.withColumn("slots_back", explode(lit([0, 1])))
        .groupBy(
            "session_id", "product_id", (col("slot") - col("slots_back")).alias("slot")
        )
        .agg(
            F.max(when(col("slots_back") == 0, col("event_ts"))).alias("last_in_slot"),
            F.min(when(col("slots_back") == 1, col("event_ts"))).alias(
                "first_in_next_slot"
            ),
        )
    )


def _build_cart_changes(
    open_carts: DataFrame, new_carts: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return deletes for stored carts that have converted, and upserts for new carts that have not."""
    columns = [*ABANDONED_CARTS.columns, "slot"]
    carts = (
        open_carts.select(*columns, lit(False).alias("is_new"))
        .unionByName(new_carts.select(*columns, lit(True).alias("is_new")))
        # One shuffle serves both the aggregation and the join. Skew is bounded: at most two rows per key per second.
        .repartition(*_SLOT_KEY)
        .groupBy(*_SLOT_KEY, "user_id", "cart_ts")
        .agg(
            F.sum("cart_events").alias("cart_events"),
            F.sum("cart_value").alias("cart_value"),
            bool_or(~col("is_new")).alias("was_listed"),
            bool_or("is_new").alias("has_news"),
        )
    )
    purchase_bounds = purchases.groupBy(_SLOT_KEY).agg(
        F.max("last_in_slot").alias("last_in_slot"),
        F.min("first_in_next_slot").alias("first_in_next_slot"),
    )
    is_converted = _is_within_purchase_window(
        "last_in_slot"
    ) | _is_within_purchase_window("first_in_next_slot")
    return (
        carts.join(purchase_bounds, _SLOT_KEY, "left")
        .withColumn("is_deleted", coalesce(is_converted, lit(False)))
        .filter(when(col("is_deleted"), col("was_listed")).otherwise(col("has_news")))
    )


def _is_within_purchase_window(purchase_ts_column: str) -> Column:
    return utc.seconds_between("cart_ts", purchase_ts_column).between(
        0, PURCHASE_WINDOW_SECONDS
    )


def _slot(timestamp_column: str) -> Column:
    return utc.time_bucket(timestamp_column, PURCHASE_WINDOW_SECONDS)


def _slot_start(slot: int) -> Column:
    return timestamp_seconds(lit(slot * PURCHASE_WINDOW_SECONDS))
