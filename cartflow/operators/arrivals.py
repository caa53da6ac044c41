"""Split stored raw events into arrivals (incremental load batches). Each row belongs to exactly one batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from cartflow.operators.skew import broadcast_if_small


@dataclass(frozen=True)
class Arrivals(Sequence[DataFrame]):
    """A sequence of ``size`` batches backed by one DataFrame, ``numbered``, with the batch index in ``arrival``."""

    numbered: DataFrame
    size: int

    @classmethod
    def of(cls, *batches: DataFrame) -> "Arrivals":
        indexed_batches = (
            batch.withColumn("arrival", lit(index))
            for index, batch in enumerate(batches)
        )
        return cls(reduce(DataFrame.unionByName, indexed_batches), len(batches))

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, index: int) -> DataFrame:
        return self.numbered.filter(col("arrival") == range(self.size)[index]).drop(
            "arrival"
        )


def split_at_landing_time(
    raw_events: DataFrame, file_listing: DataFrame, cutoff: datetime
) -> Arrivals:
    """Split events into two batches: rows from listed files that landed before ``cutoff``, and all other rows."""
    early_files = (
        file_listing.filter(col("source_file_modification_time") < cutoff)
        .select("source_file")
        .distinct()
    )
    tagged_events = raw_events.join(
        broadcast_if_small(early_files.withColumn("arrival", lit(0))),
        "source_file",
        "left",
    )
    return Arrivals(
        tagged_events.select(
            *raw_events.columns, coalesce("arrival", lit(1)).alias("arrival")
        ),
        2,
    )


def split_by_file_name(raw_events: DataFrame, max_batches: int) -> Arrivals:
    """Split events into up to ``max_batches`` batches of whole files in name order (time order for dated exports)."""
    file_name = col("source_file")
    partition_lower_bounds = (
        raw_events.select(file_name)
        .dropna()
        .distinct()
        .repartitionByRange(max_batches, file_name)
        .groupBy(spark_partition_id())
        .agg(F.min(file_name).alias("first_name"))
    )
    boundaries = sorted(row.first_name for row in partition_lower_bounds.collect())[1:]
    boundary_flags = [
        (file_name.isNotNull() & (file_name >= boundary)).cast("int")
        for boundary in boundaries
    ]
    return Arrivals(
        raw_events.withColumn("arrival", sum(boundary_flags, lit(0))),
        len(boundaries) + 1,
    )
