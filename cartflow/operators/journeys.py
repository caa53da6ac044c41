"""Shopping journeys as a Markov chain, whose states are a category and an event type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from cartflow.functions.events import EVENT_TYPES, PURCHASE, is_event
from cartflow.operators.skew import (
    broadcast_if_small,
    largest,
    aggregate_preceding_rows,
    total,
)
from cartflow.runtime import materialize, materialize_and_aggregate

STATE_COLUMNS = ("category_level_1", "event_type")

_TRANSITIONS_PER_JOB = 8


def compute_purchase_probabilities(
    events: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Per state: its number of moves, and the chance that a shopper in it goes on to buy.

    The events reduce to one count per observed pair of states. Journeys are then followed on the cluster,
    for as many moves as it takes to know every chance to within ``tolerance``.
    """
    moves = materialize(count_transitions(events))
    states = moves.groupBy("source").agg(F.sum("moves").alias("moves"))
    return states.join(_propagate_probabilities(moves, tolerance), "source").select(
        "source.*", "moves", col("chance").alias("purchase_probability")
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """How often shoppers went from one state to the next, up to the first purchase of each session.

    A null ``target`` ends the journey, and ``bought`` tells whether with a purchase.
    """
    stage = array_position(lit(list(EVENT_TYPES)), col("event_type")).alias("stage")
    order = ["event_ts", "stage", "product_id", "category_level_1"]
    steps = aggregate_preceding_rows(
        events.groupBy(
            "session_id", "event_ts", stage, "product_id", *STATE_COLUMNS
        ).agg(count("*").alias("copies")),
        keys=["session_id"],
        order=order,
        previous=largest(struct(*order, "event_type")),
        earlier_purchases=total(is_event(PURCHASE).cast("int")),
    )
    came_from = struct(*(col(f"previous.{name}").alias(name) for name in STATE_COLUMNS))
    entries = materialize(
        steps.filter(col("earlier_purchases") == 0)
        .groupBy(
            when(col("previous").isNotNull(), came_from).alias("origin"),
            when(~is_event(PURCHASE), struct(*STATE_COLUMNS)).alias("state"),
        )
        .agg(count("*").alias("entries"), F.sum("copies").alias("events"))
    )

    origin = col("origin")
    state = col("state")
    entered = col("entries")
    nowhere = lit(None)
    bookings = [
        # The step from the previous event to this one, which has no state if it is the purchase.
        (origin, state, state.isNull(), entered),
        # The steps between copies of one event.
        (state, state, lit(False), col("events") - entered),
        # Those who left the shop from a state are those who entered it, less those who moved on.
        (state, nowhere, lit(False), entered),
        (origin, nowhere, lit(False), -entered),
    ]
    values = [value for booking in bookings for value in booking]
    return (
        entries.select(
            stack(lit(len(bookings)), *values).alias(
                "source", "target", "bought", "moves"
            )
        )
        .filter(col("source").isNotNull())
        .groupBy("source", "target", "bought")
        .agg(F.sum("moves").alias("moves"))
        .filter(col("moves") > 0)
    )


def _propagate_probabilities(moves: DataFrame, tolerance: float) -> DataFrame:
    """Each job follows all journeys several moves further, and measures how many are left.

    ``undecided`` is the share of a state's journeys that have not ended yet, which bounds the error of
    its chance. Moves within a state only delay the outcome and are left out.
    """
    onward = broadcast_if_small(moves.filter(~col("source").eqNullSafe(col("target"))))
    endings = onward.filter(col("target").isNull()).select(
        "source",
        "moves",
        col("bought").cast("double").alias("chance"),
        lit(0.0).alias("undecided"),
    )
    means = [
        (F.sum(col("moves") * col(name)) / F.sum("moves")).alias(name)
        for name in ("chance", "undecided")
    ]
    values = moves.select(
        "source", lit(0.0).alias("chance"), lit(1.0).alias("undecided")
    ).distinct()
    error = 1.0
    while error > tolerance:
        for _ in range(_TRANSITIONS_PER_JOB):
            continued = (
                values.withColumnRenamed("source", "target")
                .join(onward, "target")
                .drop("target", "bought")
            )
            values = continued.unionByName(endings).groupBy("source").agg(*means)
        values, error = materialize_and_aggregate(
            values, zeroifnull(F.max("undecided"))
        )
    return values.drop("undecided")
