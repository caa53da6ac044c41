"""Session aggregation. A session is all events with the same user and session token, with no inactivity timeout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cartflow.functions import utc
from cartflow.functions.events import (
    CART,
    PURCHASE,
    REMOVAL,
    VIEW,
    count_events,
    sum_prices,
    event_time_if,
)
from cartflow.operators.layout import SessionLayout, Transform, pack_ids, unpack_ids
from cartflow.operators.skew import largest, over_rows_so_far, smallest, total
from cartflow.runtime import materialize
from cartflow.sources.tables import SESSIONS

SESSION_KEY = ("session_id", "user_id")

# Maps each exact distinct count to its source event column.
DISTINCT_COUNT_COLUMNS = {
    "distinct_products": "product_id",
    "distinct_categories": "category_id",
    "distinct_brands": "brand",
}

# Event columns required by a rollup.
ROLLUP_INPUT_COLUMNS = (
    *SESSION_KEY,
    *DISTINCT_COUNT_COLUMNS.values(),
    "event_ts",
    "event_type",
    "price",
    "category_level_1",
    "rango_precio",
)

_COUNT_COLUMNS = (
    "event_count",
    "view_count",
    "cart_count",
    "remove_count",
    "purchase_count",
)
_AMOUNT_COLUMNS = ("price_total", "cart_value_events", "purchase_value")

# Maps each session aggregate to the function that merges its partial results.
MERGE_FUNCTIONS = {
    **dict.fromkeys(("session_start", "first_touch"), smallest),
    **dict.fromkeys(("session_end", "max_event_price"), largest),
    **dict.fromkeys(
        (*_COUNT_COLUMNS, *_AMOUNT_COLUMNS, *DISTINCT_COUNT_COLUMNS), total
    ),
}


def roll_up_sessions(
    events: DataFrame, *extra_columns: str, layout: SessionLayout | None = None
) -> DataFrame:
    """Return one row per session with its time span, counts, distinct counts, amounts, funnel stages and first touch.

    Events are scanned once, and a single shuffle of the required columns feeds both the aggregates and the distinct
    counts. Sessions can be of any size: the shuffle is salted by input partition, and distinct values are shuffled
    by session and value rather than collected into a set. With a single aggregation, Spark would expand each event
    into four rows, each carrying every aggregate, and sort them all.

    IDs are shuffled as binary rather than hex strings, which cuts the shuffle size by a third. ``extra_columns``
    are passed through and must be constant within a session.

    With a ``layout``, only large sessions take this path and the rest complete after the first shuffle.
    Computing a layout requires a scan of the session IDs, which is cheap if they are already stored.
    """
    projected = events.select(*ROLLUP_INPUT_COLUMNS, *extra_columns)
    if layout is None:
        return roll_up_distributed_sessions(projected, *extra_columns)
    return layout.apply(
        projected,
        lambda rows: roll_up_colocated_sessions(rows, *extra_columns),
        lambda rows: roll_up_distributed_sessions(
            rows, *extra_columns, tasks=layout.large_tasks
        ),
    )


def roll_up_colocated_sessions(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Roll up sessions whose events are colocated in one partition, without a shuffle."""
    flagged = _flag_first_occurrences(events)
    aggregates = flagged.groupBy(*SESSION_KEY, *extra_columns).agg(
        *merge_aggregates(flagged)
    )
    return add_derived_session_columns(aggregates).select(
        *SESSIONS.columns, *extra_columns
    )


def roll_up_distributed_sessions(
    events: DataFrame, *extra_columns: str, tasks: int | None = None
) -> DataFrame:
    """Roll up sessions of any size using ``shared_shuffle``."""
    key = [*SESSION_KEY, *extra_columns]
    by_session = shared_shuffle(pack_ids(events), tasks).groupBy(key)
    aggregates = by_session.agg(*session_aggregates())
    distinct_counts = by_session.agg(
        *(
            count_distinct(column).alias(name)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        )
    )
    return add_derived_session_columns(
        unpack_ids(aggregates.join(distinct_counts, key))
    ).select(*SESSIONS.columns, *extra_columns)


def shared_shuffle(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition events so that all consumers in a query reuse one exchange and the input is computed only once.

    The shuffle key is the session and its input partition, so a very large session stays distributed. If ``tasks``
    is set, the key also includes the event timestamp, spreading even large input partitions over that many tasks.
    """
    shuffle_keys = ["session_id", spark_partition_id()]
    shuffled = (
        events.repartition(tasks, *shuffle_keys, "event_ts")
        if tasks
        else events.repartition(*shuffle_keys)
    )
    # A generator blocks column pruning, so every consumer plans an identical exchange.
    return shuffled.select(inline(array(struct("*"))))


def summarize_sessions(
    events: DataFrame, layout: SessionLayout | None = None
) -> DataFrame:
    """Aggregate sessions without distinct counts, using one shuffle of pre-aggregated rows.

    Selecting the first category or price range makes Spark sort each entire input partition. In that case, pass a
    ``layout`` to sort the events after the shuffle instead, in fixed-size tasks.
    """

    def summarize(rows: DataFrame) -> DataFrame:
        return add_derived_session_columns(
            rows.groupBy(*SESSION_KEY).agg(*session_aggregates())
        ).drop("first_touch", "price_total")

    return layout.apply(events, summarize) if layout else summarize(events)


def build_session_snapshots(
    events: DataFrame,
    first_occurrences: DataFrame | None = None,
    prior_aggregates: DataFrame | None = None,
    layout: SessionLayout | None = None,
    with_outcome: bool = False,
    only_open_carts: bool = False,
    postprocess: Transform = lambda snapshots: snapshots,
) -> DataFrame:
    """Return a cumulative snapshot of each session for every second with an event, timestamped by ``session_end``.

    For incremental updates, pass ``prior_aggregates`` and limit ``first_occurrences`` to values new to each session.
    Late events are then applied on top of the prior state and never move ``session_end`` backwards.
    ``with_outcome`` adds ``ever_buys``, which indicates whether the session has a purchase at any time.
    ``only_open_carts`` keeps only snapshots with a cart and no purchase yet.

    Regular sessions are shuffled once, as narrow event rows. Only large sessions shuffle their wide aggregates, split
    into blocks. ``postprocess`` runs on each path separately, so it can group regular sessions without another shuffle.
    """
    session_window = Window.partitionBy(*SESSION_KEY)
    order = asc_nulls_first("moment")
    measures = {name: measure(name) for name, measure in MERGE_FUNCTIONS.items()}
    ever_buys = bool_or(col("purchase_count") > 0)
    columns = [*SESSIONS.columns, "ever_buys"] if with_outcome else SESSIONS.columns

    def aggregate_by_timestamp(rows: DataFrame) -> DataFrame:
        timestamp = (
            coalesce("event_ts", "moment")
            if "moment" in rows.columns
            else col("event_ts")
        )
        return rows.groupBy(*SESSION_KEY, timestamp.alias("moment")).agg(
            *merge_aggregates(rows)
        )

    def finalize_snapshots(cumulative: DataFrame) -> DataFrame:
        snapshots = add_derived_session_columns(
            cumulative.filter(col("moment").isNotNull())
        ).select(*columns)
        return postprocess(
            snapshots.filter("is_abandoned_cart") if only_open_carts else snapshots
        )

    def build_colocated(rows: DataFrame) -> DataFrame:
        running_window = session_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        cumulative = aggregate_by_timestamp(rows).withColumns(
            {name: measure.over(running_window) for name, measure in measures.items()}
        )
        return finalize_snapshots(
            cumulative.withColumn("ever_buys", ever_buys.over(session_window))
        )

    def build_distributed(rows: DataFrame) -> DataFrame:
        cumulative = over_rows_so_far(
            aggregate_by_timestamp(rows), keys=["session_id"], order=[order], **measures
        )
        if with_outcome:
            outcomes = cumulative.groupBy("session_id").agg(
                ever_buys.alias("ever_buys")
            )
            cumulative = cumulative.join(broadcast(outcomes), "session_id")
        return finalize_snapshots(cumulative)

    def build_distributed_from_events(skewed_events: DataFrame) -> DataFrame:
        skewed_events = materialize(skewed_events)
        if only_open_carts:
            skewed_events = _filter_open_cart_events(skewed_events)
        return build_distributed(
            union_session_inputs(
                skewed_events, first_meetings(skewed_events), None, "moment"
            )
        )

    layout = layout or SessionLayout.of(events)
    events = events.select(*ROLLUP_INPUT_COLUMNS)
    if first_occurrences is None and prior_aggregates is None:
        return layout.apply(
            events,
            lambda rows: build_colocated(_flag_first_occurrences(rows)),
            build_distributed_from_events,
        )
    first_occurrences = (
        layout.apply(events, first_meetings)
        if first_occurrences is None
        else first_occurrences
    )
    return layout.apply(
        union_session_inputs(events, first_occurrences, prior_aggregates, "moment"),
        build_colocated,
        build_distributed,
    )


def union_session_inputs(
    events: DataFrame,
    first_occurrences: DataFrame,
    prior_aggregates: DataFrame | None,
    *extra_keys: str
) -> DataFrame:
    """Union events, first occurrences and optional prior aggregates as input for ``merge_aggregates``."""
    indicators = [
        (col("kind") == kind).cast("bigint").alias(name)
        for kind, name in enumerate(DISTINCT_COUNT_COLUMNS)
    ]
    distinct_increments = first_occurrences.select(
        *SESSION_KEY, *extra_keys, *indicators
    )
    rows = events.select(*ROLLUP_INPUT_COLUMNS).unionByName(
        distinct_increments, allowMissingColumns=True
    )
    return (
        rows
        if prior_aggregates is None
        else rows.unionByName(prior_aggregates, allowMissingColumns=True)
    )


def merge_aggregates(rows: DataFrame) -> list[Column]:
    """Return the ``MERGE_FUNCTIONS`` aggregate expressions for rows containing events, partial aggregates or both."""
    aggregates = _event_aggregates()
    for name, measure in MERGE_FUNCTIONS.items():
        if name in rows.columns:
            _, aggregate, combine = measure(name)
            aggregates[name] = (
                combine(aggregates[name], aggregate(name))
                if name in aggregates
                else zeroifnull(aggregate(name))
            )
    return [value.alias(name) for name, value in aggregates.items()]


def first_meetings(events: DataFrame) -> DataFrame:
    """Deduplicate the output of ``unpivot_session_values``, keeping each value's earliest timestamp as ``moment``.

    Previously seen values added by ``union_known_values`` are excluded.
    """
    return (
        unpivot_session_values(events, "event_ts")
        .groupBy(*SESSION_KEY, "kind", "value")
        .agg(
            F.min("event_ts").alias("moment"),
            bool_or(isnull("event_ts")).alias("is_known"),
        )
        .filter(~col("is_known"))
        .drop("is_known")
    )


def union_known_values(events: DataFrame, known_values: DataFrame) -> DataFrame:
    """Build the input for ``first_meetings`` by appending ``known_values`` as events with a null timestamp."""
    values = [
        when(col("kind") == kind, col("value"))
        .cast(events.schema[column].dataType)
        .alias(column)
        for kind, column in enumerate(DISTINCT_COUNT_COLUMNS.values())
    ]
    event_values = events.select(
        *SESSION_KEY, *DISTINCT_COUNT_COLUMNS.values(), "event_ts"
    )
    return event_values.unionByName(
        known_values.select(*SESSION_KEY, *values), allowMissingColumns=True
    )


def unpivot_session_values(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each event's non-null product, category and brand into rows of session key, ``kind`` and ``value``."""
    values = [
        struct(lit(kind).alias("kind"), col(column).cast("string").alias("value"))
        for kind, column in enumerate(DISTINCT_COUNT_COLUMNS.values())
    ]
    return events.select(*SESSION_KEY, *extra_columns, inline(array(*values))).filter(
        col("value").isNotNull()
    )


def session_aggregates() -> list[Column]:
    """Return the aggregate expressions that need fixed-size state per session. Non-event rows are ignored."""
    return [value.alias(name) for name, value in _event_aggregates().items()]


def add_derived_session_columns(aggregates: DataFrame) -> DataFrame:
    """Derive duration, average price, funnel flags and session start attributes from ``session_aggregates``."""
    has_cart = col("cart_count") > 0
    has_purchase = col("purchase_count") > 0
    return aggregates.withColumns(
        {name: col(name).cast("decimal(28,2)") for name in _AMOUNT_COLUMNS}
    ).withColumns(
        {
            "avg_event_price": (col("price_total") / col("event_count")).cast(
                "decimal(22,6)"
            ),
            "duration_seconds": utc.seconds_between("session_start", "session_end"),
            "has_view": col("view_count") > 0,
            "has_cart": has_cart,
            "has_purchase": has_purchase,
            "is_abandoned_cart": has_cart & ~has_purchase,
            "first_category": col("first_touch.category_level_1"),
            "first_price_range": col("first_touch.rango_precio"),
            "start_hour": utc.hour("session_start"),
            "is_weekend": utc.is_weekend("session_start"),
            "cohort_month": utc.month_label(utc.date("session_start")),
        }
    )


def _event_aggregates() -> dict[str, Column]:
    # Events often share a timestamp; the remaining fields break ties to make the first touch deterministic.
    touch = struct("event_ts", "product_id", "category_level_1", "rango_precio")
    return {
        "session_start": F.min("event_ts"),
        "session_end": F.max("event_ts"),
        "event_count": count("event_ts"),
        "view_count": count_events(VIEW),
        "cart_count": count_events(CART),
        "remove_count": count_events(REMOVAL),
        "purchase_count": count_events(PURCHASE),
        "price_total": F.sum("price"),
        "max_event_price": F.max("price"),
        "cart_value_events": sum_prices(CART),
        "purchase_value": sum_prices(PURCHASE),
        "first_touch": F.min(when(col("event_ts").isNotNull(), touch)),
    }


def _flag_first_occurrences(events: DataFrame) -> DataFrame:
    """Flag each value's first occurrence in a session for distinct counting. Intended for colocated sessions."""

    def is_first_occurrence(column: str) -> Column:
        value_window = Window.partitionBy(*SESSION_KEY, column).orderBy("event_ts")
        return col(column).isNotNull() & (row_number().over(value_window) == 1)

    return events.withColumns(
        {
            name: is_first_occurrence(column).cast("bigint")
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        }
    )


def _filter_open_cart_events(events: DataFrame) -> DataFrame:
    """Filter to the events needed for open carts and their outcomes. The sessions must be few enough to broadcast.

    Keeps events from sessions with a cart, up to and including the timestamp of the first purchase.
    """
    first_cart = F.min(event_time_if(CART)).alias("carted")
    first_purchase = F.min(event_time_if(PURCHASE)).alias("bought")
    cart_sessions = (
        events.groupBy("session_id")
        .agg(first_cart, first_purchase)
        .filter(col("carted").isNotNull())
    )
    joined = events.join(broadcast(cart_sessions), "session_id")
    return joined.filter(isnull("bought") | (col("event_ts") <= col("bought"))).select(
        *events.columns
    )
