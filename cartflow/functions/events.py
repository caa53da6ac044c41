"""Domain constants and expressions for event types, session keys, category levels and price bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    sha2,
    substring_index,
    trim,
    when,
)

# Event types, in funnel order.
VIEW = "view"
CART = "cart"
REMOVAL = "remove_from_cart"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, CART, REMOVAL, PURCHASE)

# Price bands used in published reports, as (label, exclusive upper bound).
PRICE_BANDS = (
    ("01_bajo_<10", 10),
    ("02_medio_10_49.99", 50),
    ("03_alto_50_99.99", 100),
)
TOP_PRICE_BAND = "04_premium_>=100"


def is_event(*event_types: str) -> Column:
    """Return whether the row has one of the given event types."""
    return col("event_type").isin(*event_types)


def count_events(event_type: str) -> Column:
    """Count the events of the given type in each group."""
    return count_if(is_event(event_type))


def sum_prices(event_type: str) -> Column:
    """Sum the prices of events of the given type, returning 0 if the group has none."""
    return F.sum(when(is_event(event_type), col("price")).otherwise(0))


def event_time_if(event_type: str) -> Column:
    """Return the event timestamp if the row has the given type, otherwise null."""
    return when(is_event(event_type), col("event_ts"))


def activity_totals() -> list[Column]:
    """Return aggregate expressions for ``views``, ``carts``, ``removals``, ``purchases`` and ``revenue``."""
    return [
        count_events(VIEW).alias("views"),
        count_events(CART).alias("carts"),
        count_events(REMOVAL).alias("removals"),
        count_events(PURCHASE).alias("purchases"),
        sum_prices(PURCHASE).alias("revenue"),
    ]


def session_key(raw_user_col: str, raw_token_col: str) -> Column:
    """Build the session id. The user id is hashed unparsed, so ``7`` and ``007`` have separate sessions."""
    return sha2(concat_ws("|", trim(raw_user_col), trim(raw_token_col)), 256)


def top_category(category_col: str) -> Column:
    """Return the first level of a dot-separated category path."""
    return substring_index(category_col, ".", 1)


def subcategory(category_col: str) -> Column:
    """Return the second level of a dot-separated category path, or null if it has only one."""
    return when(
        col(category_col).contains("."),
        substring_index(substring_index(category_col, ".", 2), ".", -1),
    )


def price_band(price_col: str) -> Column:
    """Map a price to its price band label."""
    lower_bands = [
        when(col(price_col) < upper_bound, label) for label, upper_bound in PRICE_BANDS
    ]
    return coalesce(*lower_bands, lit(TOP_PRICE_BAND))
