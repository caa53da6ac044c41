"""Batch loads for the clean events table, for warehouses without streaming ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartflow.operators.cleaning import clean_events, rejected_events
from cartflow.sources.tables import CLEAN_EVENTS, QUARANTINE
from cartflow.sources.warehouse import Warehouse


def load_clean_events(raw_events: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the clean events table with the valid rows from ``raw_events``."""
    warehouse.replace(CLEAN_EVENTS, clean_events(raw_events))


def load_with_quarantine(raw_events: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the clean events and quarantine tables, writing each input row to exactly one of them."""
    warehouse.replace_all(
        (CLEAN_EVENTS, clean_events(raw_events)),
        (QUARANTINE, rejected_events(raw_events)),
    )


def backfill_month(
    raw_events: DataFrame,
    warehouse: Warehouse,
    year: int,
    month: int,
    allow_empty: bool = False,
) -> None:
    """Overwrite one UTC month of the clean events table, leaving other partitions untouched.

    Raises ``ValueError`` if there are no valid events for that month, unless ``allow_empty`` is set.
    An empty month is more likely to be the wrong input than an intentional delete.
    """
    events = clean_events(raw_events).filter(
        (col("event_year") == year) & (col("event_month") == month)
    )
    if not allow_empty and events.isEmpty():
        raise ValueError(
            f"The input holds no valid event of {year}-{month:02}; the stored month was left as it is."
        )
    warehouse.replace(CLEAN_EVENTS, events, event_year=year, event_month=month)
