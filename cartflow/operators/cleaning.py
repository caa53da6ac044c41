"""Parse, validate and enrich raw events. All transformations are shuffle-free and support streaming."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    month,
    struct,
    when,
    year,
)

from cartflow.functions import parsing, utc
from cartflow.functions.events import (
    EVENT_TYPES,
    is_event,
    price_band,
    session_key,
    subcategory,
    top_category,
)
from cartflow.sources.landing import EVENT_FIELDS

TYPED_FIELDS = ("event_ts", *EVENT_FIELDS[1:])
LINEAGE_TYPES = {
    "source_file": "string",
    "source_file_path": "string",
    "processing_timestamp": "timestamp",
}


def quality_rules() -> dict[str, Column]:
    """Return the data quality predicates for typed events, keyed by published rule name. None evaluates to null."""
    return {
        "fecha_valida": col("event_ts").isNotNull(),
        "tipo_evento_valido": coalesce(is_event(*EVENT_TYPES), lit(False)),
        "producto_valido": col("product_id").isNotNull(),
        "usuario_valido": col("user_id").isNotNull(),
        "sesion_presente": col("user_session").isNotNull(),
        "precio_valido": coalesce(col("price") > 0, lit(False)),
    }


def cast_events(raw_events: DataFrame) -> DataFrame:
    """Cast and normalize the fields of every raw event. Malformed values become null."""
    return _parse_events(raw_events).select(*TYPED_FIELDS, "source_file")


def clean_events(raw_events: DataFrame) -> DataFrame:
    """Keep rows that pass every quality rule and add session id, category levels, price band and date parts.

    Duplicates are retained. Lineage columns pass through unchanged, and are null if missing from the input.
    """
    event_date = utc.date("event_ts")
    lineage_columns = [
        (
            col(name)
            if name in raw_events.columns
            else lit(None).cast(data_type).alias(name)
        )
        for name, data_type in LINEAGE_TYPES.items()
    ]
    return (
        _parse_events(raw_events)
        .filter(reduce(and_, quality_rules().values()))
        .select(
            *TYPED_FIELDS,
            session_key("text.user_id", "text.user_session").alias("session_id"),
            top_category("category_code").alias("category_level_1"),
            subcategory("category_code").alias("category_level_2"),
            price_band("price").alias("rango_precio"),
            event_date.alias("event_date"),
            year(event_date).alias("event_year"),
            month(event_date).alias("event_month"),
            utc.hour("event_ts").alias("event_hour"),
            *lineage_columns,
        )
    )


def rejected_events(raw_events: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their raw values and the names of all failed rules."""
    failed_rules = concat_ws(
        ",", *(when(~predicate, name) for name, predicate in quality_rules().items())
    )
    return (
        _parse_events(raw_events)
        .select("text.*", "source_file", failed_rules.alias("broken_rules"))
        .filter(col("broken_rules") != "")
    )


def check_rules(raw_events: DataFrame) -> DataFrame:
    """Return each raw event's source file, a pass/fail flag per quality rule and the number of ``failures``."""
    rules = quality_rules()
    return _parse_events(raw_events).select(
        "source_file",
        *(predicate.alias(name) for name, predicate in rules.items()),
        sum((~predicate).cast("int") for predicate in rules.values()).alias("failures"),
    )


def _parse_events(raw_events: DataFrame) -> DataFrame:
    """Parse events into typed fields, keeping the lineage columns and storing raw values in the ``text`` struct.

    Predicate pushdown inlines projected expressions into the filter, which would parse every row twice.
    The expensive fields are therefore emitted by a single-row generator that acts as a pushdown barrier.
    The event type is parsed outside the generator, so a filter on it still skips the expensive parsing.
    """
    expensive_fields = struct(
        parsing.parse_time("event_time").alias("event_ts"),
        parsing.parse_id("product_id").alias("product_id"),
        parsing.parse_price("price").alias("price"),
        parsing.parse_id("user_id").alias("user_id"),
    )
    return raw_events.select(
        inline(array(expensive_fields)),
        parsing.parse_keyword("event_type").alias("event_type"),
        parsing.parse_id("category_id").alias("category_id"),
        parsing.parse_label("category_code").alias("category_code"),
        parsing.parse_label("brand").alias("brand"),
        parsing.parse_token("user_session").alias("user_session"),
        struct(*EVENT_FIELDS).alias("text"),
        *(name for name in LINEAGE_TYPES if name in raw_events.columns),
    )
