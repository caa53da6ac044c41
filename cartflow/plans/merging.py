"""Incremental session upserts from numbered batches, for histories too large to rebuild on every refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from cartflow.operators.sessions import ROLLUP_INPUT_COLUMNS
from cartflow.runtime import materialize_and_aggregate
from cartflow.sources.journal import Journal
from cartflow.sources.tables import MERGED_SESSIONS, SESSIONS
from cartflow.sources.upserts import UpsertTable
from cartflow.sources.warehouse import Warehouse
from cartflow.streaming.totals import merge_events


def merge_arrival(events: DataFrame, warehouse: Warehouse, batch_id: int) -> None:
    """Upsert sessions from a batch of clean events.

    Batch IDs are sequential from 0, and replaying a batch is idempotent. Only affected sessions are written,
    by merging their stored aggregates with the new events; earlier events are not retained.
    """
    journal = Journal(warehouse.spark, warehouse.progress_folder(MERGED_SESSIONS))
    next_batch_id = len(journal)
    if not 0 <= batch_id <= next_batch_id:
        raise ValueError(
            f"Arrival {batch_id} is out of turn; the next one to merge is {next_batch_id}."
        )

    hash_sum = F.sum(xxhash64(*ROLLUP_INPUT_COLUMNS).cast("decimal(38,0)"))
    events, checksum = materialize_and_aggregate(
        events.select(*ROLLUP_INPUT_COLUMNS), hash_sum.cast("string")
    )
    if batch_id == next_batch_id:
        merge_events(events, warehouse, MERGED_SESSIONS, batch_id)
        journal.append(arrival=batch_id, checksum=checksum)
    elif {"arrival": batch_id, "checksum": checksum} not in journal.newest_first():
        raise ValueError(
            f"Arrival {batch_id} was merged with other events; the next one to merge is {next_batch_id}."
        )


def read_merged_sessions(warehouse: Warehouse) -> DataFrame:
    """Read the merged sessions, each marked as ``inserted``, ``updated`` or ``unchanged`` by the latest batch."""
    sessions = UpsertTable(warehouse, MERGED_SESSIONS)
    latest_batch_id = sessions.last_batch()
    change_type = when(
        col("batch_id") == latest_batch_id, col("last_change")
    ).otherwise("unchanged")
    return sessions.read_with_batch_ids().select(
        *SESSIONS.columns, change_type.alias("last_change")
    )
