"""The data dictionary: name, schema, comment and tags of every warehouse table."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import StructType

from cartflow.sources.landing import EVENT_SCHEMA


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. ``key`` and ``snapshot_every`` apply only to upsert tables."""

    name: str
    comment: str
    tags: Mapping[str, str]
    schema: str
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    snapshot_every: int = 50

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


SILVER_TAGS = {"layer": "silver", "quality": "silver"}
GOLD_TAGS = {"layer": "gold", "quality": "gold"}
MODEL_TAGS = {"layer": "model"}

# Events

RECEIVED_EVENTS = Table(
    name="events_bronze",
    comment="Events exactly as they were received, with the file that each came from",
    tags={"layer": "bronze", "quality": "bronze", "source_format": "csv"},
    schema=f"""{EVENT_SCHEMA}, source_file string, source_file_path string, source_file_size bigint,
        source_file_modification_time timestamp, processing_timestamp timestamp""",
)

CLEAN_EVENTS = Table(
    name="events_silver",
    comment="Typed and enriched events that passed every quality rule; repeats are kept",
    tags=SILVER_TAGS,
    schema="""event_ts timestamp, event_type string, product_id bigint, category_id bigint,
        category_code string, brand string, price decimal(18,2), user_id bigint, user_session string,
        session_id string, category_level_1 string, category_level_2 string, rango_precio string,
        event_date date, event_year int, event_month int, event_hour int, source_file string,
        source_file_path string, processing_timestamp timestamp""",
    partition_by=("event_year", "event_month"),
)

QUARANTINE = Table(
    name="events_quarantine",
    comment="Rejected events in their original text, with the rules they broke",
    tags={"layer": "silver", "quality": "rejected"},
    schema=f"{EVENT_SCHEMA}, source_file string, broken_rules string",
)

UNIQUE_EVENTS = Table(
    name="events_unique",
    comment="Each valid event once, however often it was sent",
    tags=SILVER_TAGS,
    schema="""session_id string, event_ts timestamp, event_type string, product_id bigint,
        price decimal(18,2), user_id bigint""",
)

# Sessions

SESSIONS = Table(
    name="sessions_silver",
    comment="Span, activity, diversity, money, funnel stages and first touch of each session",
    tags={"layer": "silver", "grain": "one_row_per_session"},
    schema="""session_id string, user_id bigint, session_start timestamp, session_end timestamp,
        duration_seconds bigint, event_count bigint, view_count bigint, cart_count bigint,
        remove_count bigint, purchase_count bigint, distinct_products bigint, distinct_categories bigint,
        distinct_brands bigint, avg_event_price decimal(22,6), max_event_price decimal(18,2),
        cart_value_events decimal(28,2), purchase_value decimal(28,2), has_view boolean, has_cart boolean,
        has_purchase boolean, is_abandoned_cart boolean, first_category string, first_price_range string,
        start_hour int, is_weekend boolean, cohort_month string""",
)

MERGED_SESSIONS = replace(
    SESSIONS,
    name="sessions_merged",
    schema=f"""{SESSIONS.schema}, last_change string, price_total decimal(28,2),
        first_touch struct<event_ts: timestamp, product_id: bigint, category_level_1: string, rango_precio: string>,
        met_products array<bigint>, met_categories array<bigint>, met_brands array<string>""",
    key=("session_id",),
)

SESSION_DISTINCT_VALUES = Table(
    name="sessions_merged_values",
    comment="Each product, category and brand that a large merged session has met, and when it first did",
    tags=SILVER_TAGS,
    schema="session_id string, user_id bigint, kind int, value string, moment timestamp, batch_id bigint",
    partition_by=("batch_id",),
)

LIVE_SESSIONS = replace(SESSIONS, name="sessions_live", key=("session_id",))

FEATURES = Table(
    name="session_features",
    comment="Predictors and abandonment label of each session with a cart",
    tags={
        "layer": "silver",
        "grain": "one_row_per_cart_session",
        "target": "label_abandonment",
    },
    schema="""session_id string, user_id bigint, session_start timestamp, cohort_month string,
        label_abandonment int, duration_seconds bigint, event_count bigint, view_count bigint,
        cart_count bigint, remove_count bigint, distinct_products bigint, distinct_categories bigint,
        distinct_brands bigint, avg_event_price double, max_event_price double, cart_value_events double,
        start_hour int, is_weekend int, first_category string, first_price_range string""",
)

# Reports

FUNNEL = Table(
    name="gold_funnel",
    comment="Sessions that viewed, carted and bought, with the rates between the stages",
    tags=GOLD_TAGS,
    schema="""total_sesiones bigint, sesiones_con_vista bigint, sesiones_con_carrito bigint,
        sesiones_con_compra bigint, tasa_view_a_cart double, tasa_cart_a_purchase double,
        tasa_conversion_general double""",
)

SEGMENTS = Table(
    name="gold_abandono_segmento",
    comment="Removals and purchases per cart event, by category, brand and price band",
    tags=GOLD_TAGS,
    schema="""category_level_1 string, brand string, rango_precio string, total_carritos bigint,
        total_abandonos bigint, total_compras bigint, tasa_abandono double, tasa_conversion double""",
)

MONTHLY_TREND = Table(
    name="gold_tendencia_mensual",
    comment="Sessions and view-to-purchase conversion, by the month in which the sessions started",
    tags=GOLD_TAGS,
    schema="""cohort_month string, total_sesiones bigint, sesiones_con_vista bigint,
        sesiones_con_compra bigint, tasa_conversion_mensual double""",
)

PRICES = Table(
    name="gold_precio_comprado_vs_abandonado",
    comment="Volume and mean price of bought and of removed products, by category and price band",
    tags=GOLD_TAGS,
    schema="""event_type string, category_level_1 string, rango_precio string, total_eventos bigint,
        precio_promedio decimal(19,2)""",
)

DAILY_REACH = Table(
    name="daily_reach",
    comment="Mergeable sketches of the users and sessions behind each day and event type",
    tags=GOLD_TAGS,
    schema="event_date date, event_type string, events bigint, user_sketch binary, session_sketch binary",
)

LIVE_SEGMENTS = replace(
    SEGMENTS, name="segments_live", key=("category_level_1", "brand", "rango_precio")
)

LIVE_PRICES = replace(
    PRICES, name="prices_live", key=("event_type", "category_level_1", "rango_precio")
)

RULE_COUNTS = Table(
    name="quality_rule_counts",
    comment="Received events that passed and failed each quality rule so far",
    tags=GOLD_TAGS,
    schema="rule_name string, passed bigint, failed bigint, failed_only bigint",
    key=("rule_name",),
)

HOURLY_ACTIVITY = Table(
    name="hourly_activity",
    comment="Events by type and revenue in each UTC hour",
    tags=GOLD_TAGS,
    schema="""hour_start timestamp, views bigint, carts bigint, removals bigint, purchases bigint,
        revenue decimal(28,2)""",
    key=("hour_start",),
)

ABANDONED_CARTS = Table(
    name="unbought_carts",
    comment="Cart events that no purchase of the product followed within thirty minutes",
    tags=GOLD_TAGS,
    schema="""session_id string, user_id bigint, product_id bigint, cart_ts timestamp, cart_events bigint,
        cart_value decimal(28,2)""",
    # Snapshots are sorted by key, so leading with the timestamp enables data skipping on date filters.
    key=("cart_ts", "session_id", "product_id"),
)

PURCHASE_SLOTS = Table(
    name="purchase_slots",
    comment="The purchases that can settle the cart events of a session, product and half hour",
    tags=SILVER_TAGS,
    schema="""session_id string, product_id bigint, slot bigint, last_in_slot timestamp,
        first_in_next_slot timestamp, batch_id bigint""",
    partition_by=("batch_id",),
)

# Models

RUN_HISTORY = Table(
    name="model_run_history",
    comment="Name, parameters and metrics of every evaluation run; rows are only ever added",
    tags=MODEL_TAGS,
    schema="""run_id string, recorded_at timestamp, modelo string, cohort_month string, run_name string,
        params string, auc_roc double, auc_pr double, accuracy double, precision double, recall double,
        f1 double""",
)

SESSION_SCORES = Table(
    name="session_scores",
    comment="Predicted chance of abandonment of each cart session",
    tags=MODEL_TAGS,
    schema="""session_id string, user_id bigint, cohort_month string, label_abandonment int,
        probability double, prediction int""",
)

SESSION_RISK = Table(
    name="session_risk",
    comment="Current chance of abandonment of each session with a cart and no purchase yet",
    tags=MODEL_TAGS,
    schema="""session_id string, user_id bigint, session_end timestamp, event_count bigint,
        probability double, at_risk boolean""",
    key=("session_id",),
)

INCENTIVE_OFFERS = Table(
    name="incentive_offers",
    comment="The one coupon or reminder offered to a session, and what was known at that moment",
    tags=MODEL_TAGS,
    schema="""session_id string, user_id bigint, triggered_at timestamp, event_count bigint,
        cart_value_events double, probability double, threshold double, incentive string, already_bought boolean,
        batch_id bigint""",
    partition_by=("batch_id",),
)

OFFER_SESSIONS = replace(MERGED_SESSIONS, name="incentive_sessions")

OFFER_THRESHOLDS = Table(
    name="offer_thresholds",
    comment="The risk from which each stored open-cart model makes an offer",
    tags=MODEL_TAGS,
    schema="model_name string, incentive_cost int, threshold double",
)

OPEN_CART_OFFERS = Table(
    name="open_cart_offers",
    comment="The first moment at which an open cart's risk reached the model's threshold",
    tags=MODEL_TAGS,
    schema="session_id string, user_id bigint, offer_ts timestamp, offer_probability double",
)
