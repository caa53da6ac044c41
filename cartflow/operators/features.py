"""Feature tables for the abandonment models, covering the sessions that have a cart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, when

from cartflow.functions import utc
from cartflow.functions.events import (
    CART,
    PURCHASE,
    count_events,
    is_event,
    event_time_if,
)
from cartflow.operators.layout import SessionLayout, pack_ids, unpack_ids
from cartflow.operators.sessions import (
    ROLLUP_INPUT_COLUMNS,
    SESSION_KEY,
    roll_up_colocated_sessions,
    roll_up_distributed_sessions,
    build_session_snapshots,
)
from cartflow.operators.skew import (
    broadcast_if_small,
    largest,
    aggregate_preceding_rows,
    total,
)
from cartflow.sources.tables import FEATURES

# The label and the predictors, in feature vector order. event_count is excluded because, combined with the
# other counts, it leaks the purchase count. cohort_month is excluded because it does not generalize to future months.
LABEL = "label_abandonment"
NUMERIC_PREDICTORS = (
    "duration_seconds",
    "view_count",
    "cart_count",
    "remove_count",
    "distinct_products",
    "distinct_categories",
    "distinct_brands",
    "avg_event_price",
    "max_event_price",
    "cart_value_events",
    "start_hour",
    "is_weekend",
)
CATEGORICAL_PREDICTORS = ("first_category", "first_price_range")
PREDICTORS = NUMERIC_PREDICTORS + CATEGORICAL_PREDICTORS


def session_features(sessions: DataFrame, *extra_columns: str) -> DataFrame:
    """Build features for sessions with a cart, dropping purchase columns. The label is 1 if nothing was purchased.

    Durations, distinct counts and prices cover the whole session, including purchases; see
    ``first_cart_features`` for point-in-time features available early enough to act on. ``extra_columns``
    lists additional session columns to keep.
    """
    return (
        sessions.filter("has_cart")
        .withColumns(
            {LABEL: col("is_abandoned_cart").cast("int"), **_predictor_casts()}
        )
        .select(*FEATURES.columns, *extra_columns)
    )


def first_cart_features(events: DataFrame) -> DataFrame:
    """Build point-in-time features as of each session's first cart event, labelled with the session's final outcome.

    A join sorts events in a fixed number of shuffle partitions. If the data outgrows them or any session is large,
    regular sessions are processed in fixed-size partitions instead, and large sessions use a broadcast join.
    """
    outcome_columns = ("first_cart_ts", LABEL)
    first_cart_ts = F.min(event_time_if(CART))
    purchase_count = count_events(PURCHASE)

    def aggregate_outcomes(df: DataFrame) -> DataFrame:
        by_session = df.filter(is_event(CART, PURCHASE)).groupBy("session_id")
        outcomes = by_session.agg(
            first_cart_ts.alias("first_cart_ts"),
            (purchase_count == 0).cast("int").alias(LABEL),
        )
        return outcomes.filter(col("first_cart_ts").isNotNull())

    def filter_as_of_first_cart(labelled_events: DataFrame) -> DataFrame:
        return labelled_events.filter(
            ~is_event(PURCHASE) & (col("event_ts") <= col("first_cart_ts"))
        )

    def roll_up_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("session_id")
        outcome_exprs = {
            "first_cart_ts": first_cart_ts.over(window),
            LABEL: (purchase_count.over(window) == 0).cast("int"),
        }
        return roll_up_colocated_sessions(
            filter_as_of_first_cart(df.withColumns(outcome_exprs)), *outcome_columns
        )

    def roll_up_with_broadcast(df: DataFrame) -> DataFrame:
        labelled_events = df.join(broadcast(aggregate_outcomes(df)), "session_id")
        return roll_up_distributed_sessions(
            filter_as_of_first_cart(labelled_events),
            *outcome_columns,
            tasks=layout.large_tasks,
        )

    layout = SessionLayout.of(events)
    events = events.select(*ROLLUP_INPUT_COLUMNS)
    if layout.large or layout.tasks > int(
        events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        sessions = layout.apply(events, roll_up_with_window, roll_up_with_broadcast)
    else:
        labelled_events = pack_ids(events).join(
            pack_ids(broadcast_if_small(aggregate_outcomes(events))), "session_id"
        )
        sessions = roll_up_distributed_sessions(
            filter_as_of_first_cart(unpack_ids(labelled_events)), *outcome_columns
        )
    return sessions.withColumns(_predictor_casts()).select(
        *SESSION_KEY, *outcome_columns, *PREDICTORS
    )


def live_features(events: DataFrame) -> DataFrame:
    """Build the feature rows a streaming job would have scored, labelled with each session's final outcome.

    Unlike the other feature tables, this has a row for every second (``session_end``) in which an open cart changed,
    so long sessions carry more weight. The train/test split still assigns all of a session's rows to the same set.
    """
    snapshots = build_session_snapshots(events, with_outcome=True, only_open_carts=True)
    open_carts = session_features(snapshots, "session_end", "ever_buys")
    return open_carts.withColumn(LABEL, (~col("ever_buys")).cast("int")).select(
        *FEATURES.columns, "session_end"
    )


def user_history(sessions: DataFrame) -> DataFrame:
    """For each cart session, aggregate the user's sessions that ended before it started.

    Session starts and ends are placed on one timeline per user, which avoids a self-join.
    Starts sort before ends on ties, so sessions ending in the same second are excluded from the history.
    """
    is_end = col("is_end")
    timeline = (
        sessions.withColumn("is_end", explode(lit([False, True])))
        .filter(is_end | col("has_cart"))
        .select(
            *SESSION_KEY,
            when(is_end, col("session_end"))
            .otherwise(col("session_start"))
            .alias("moment"),
            "is_end",
            "is_abandoned_cart",
            "has_purchase",
            "purchase_value",
        )
    )
    history = aggregate_preceding_rows(
        timeline,
        keys=["user_id"],
        order=["moment", "is_end"],
        prior_sessions=total(is_end.cast("int")),
        prior_abandoned=total((is_end & col("is_abandoned_cart")).cast("int")),
        prior_buying=total((is_end & col("has_purchase")).cast("int")),
        prior_purchase_value=total(when(is_end, col("purchase_value"))),
        last_end=largest(when(is_end, col("moment"))),
    )
    return history.filter(~is_end).select(
        *SESSION_KEY,
        col("moment").alias("session_start"),
        "prior_sessions",
        "prior_abandoned",
        "prior_buying",
        "prior_purchase_value",
        utc.seconds_between("last_end", "moment").alias("seconds_since_last"),
    )


def _predictor_casts() -> dict[str, Column]:
    monetary_columns = ("avg_event_price", "max_event_price", "cart_value_events")
    return {"is_weekend": col("is_weekend").cast("int")} | {
        name: col(name).cast("double") for name in monetary_columns
    }
