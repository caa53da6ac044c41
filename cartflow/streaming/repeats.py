"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cartflow.operators.layout import pack_ids, unpack_ids
from cartflow.sources.tables import UNIQUE_EVENTS
from cartflow.sources.warehouse import Warehouse


def keep_unique_events(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate and append clean events, regardless of how often or how late duplicates arrive."""
    deduplicated_df = first_sightings(pack_ids(events.select(*UNIQUE_EVENTS.columns)))
    return warehouse.append_stream(UNIQUE_EVENTS, unpack_ids(deduplicated_df))


def first_sightings(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting the first occurrence of each row.

    Streaming deduplication does not pre-aggregate, so a heavily duplicated row would overload one task.
    Duplicates within each Arrow batch are therefore dropped before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_table = pa.Table.from_batches([batch])
            yield from arrow_table.group_by(
                arrow_table.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_within_batches, stream.schema.toNullable()
    ).dropDuplicates()
