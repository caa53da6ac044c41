"""Window aggregates and joins for skewed data, where a hot key such as a bot accounts for many of the rows.

A standard window sends all rows for a key to one task. Here, rows are first range-partitioned by key and
sort order into blocks of similar size, so a hot key spans many blocks. The window is evaluated per block,
then combined with the key's partial aggregates from other blocks (the carry). A key that spans several blocks
is the first key in all but one of them, so the carry has about two rows per block and is safe to broadcast.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructField, TimestampType

from cartflow.runtime import materialize_and_aggregate

SortOrder = Sequence[Column | str]

MAX_BROADCAST_BYTES = 64 * 1024**2


class Measure(NamedTuple):
    """A mergeable aggregate of ``value``; ``combine`` merges two nullable partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(window)


def total(value: Column | str) -> Measure:
    """Return a sum measure, which is 0 for empty input."""
    return Measure(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def smallest(value: Column | str) -> Measure:
    """Return a minimum measure, which is null for empty input."""
    return Measure(value, F.min, least)


def largest(value: Column | str) -> Measure:
    """Return a maximum measure, which is null for empty input."""
    return Measure(value, F.max, greatest)


def aggregate_preceding_rows(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **measures: Measure
) -> DataFrame:
    """Add each measure as a running aggregate per key, sorted by ``order`` and excluding the current row.

    Ties in ``order`` are broken arbitrarily.
    """
    return _add_running_aggregates(rows, keys, order, measures, last_row=-1)


def over_rows_so_far(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **measures: Measure
) -> DataFrame:
    """Add running aggregates like ``aggregate_preceding_rows``, but including the current row."""
    return _add_running_aggregates(
        rows, keys, order, measures, last_row=Window.currentRow
    )


def aggregate_over_group(
    rows: DataFrame, keys: Sequence[str], spread_by: SortOrder, **measures: Measure
) -> DataFrame:
    """Add each measure, aggregated over all rows with the same key. Hot keys are split by ``spread_by``."""
    block_window = Window.partitionBy(*keys, "_block")
    has_no_carry = col("_carry").isNull()
    result_columns = {
        name: measure.combine(
            col(f"_carry.{name}"), when(has_no_carry, measure.over(block_window))
        )
        for name, measure in measures.items()
    }
    return _aggregate_in_blocks(
        rows, keys, spread_by, measures, Window.partitionBy("_key"), result_columns
    )


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to one side of a join if its measured size is at most ``max_bytes``.

    The DataFrame is always materialized. Adaptive query execution (AQE) only splits a skewed join partition
    when both sides come directly from a shuffle, which is not the case for the output of an aggregation.
    """
    rows, size_bytes = materialize_with_size(rows)
    return broadcast(rows) if size_bytes <= max_bytes else rows


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its approximate size in bytes."""
    return materialize_and_aggregate(
        rows, zeroifnull(F.sum(sum(map(_size_in_bytes, rows.schema))))
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return the ``key_hash`` column, a compact substitute for a wide key in ``filter_by_key_hash``."""
    return xxhash64(*keys).alias("key_hash")


def filter_by_key_hash(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> DataFrame:
    """Keep rows whose ``key_hash`` is in ``hashes``. Hash collisions can produce false positives."""
    return rows.join(
        hashes.select("key_hash"), xxhash64(*keys) == col("key_hash"), "left_semi"
    )


def repeat_rows(
    rows: DataFrame, count_column: str, per_task: int = 100_000
) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, spreading large counts across tasks."""
    columns = [name for name in rows.columns if name != count_column]
    remaining_counts = sequence(col(count_column), lit(1), lit(-per_task))
    # Set the partition count explicitly, or AQE would coalesce the small partitions before they are exploded.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn("_remaining", explode(remaining_counts))
        .repartition(num_partitions, *columns, "_remaining")
        .withColumn(
            "_copy", explode(sequence(lit(1), least("_remaining", lit(per_task))))
        )
        .select(*columns)
    )


def _add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    measures: dict[str, Measure],
    last_row: int,
) -> DataFrame:
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, last_row)
    )
    carry_window = (
        Window.partitionBy("_key")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_columns = {
        name: measure.combine(col(f"_carry.{name}"), measure.over(block_window))
        for name, measure in measures.items()
    }
    return _aggregate_in_blocks(
        rows, keys, order, measures, carry_window, result_columns
    )


def _aggregate_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    measures: dict[str, Measure],
    carry_window: WindowSpec,
    result_columns: dict[str, Column],
) -> DataFrame:
    """Add ``result_columns``, which may reference ``_block`` and the key's measures over ``carry_window``.

    These measures are in the ``_carry`` struct, which is null for keys that do not start any block.
    """
    partitioned, first_key_hashes = _partition_into_blocks(rows, keys, order)
    block_count = max(first_key_hashes, default=0) + 1
    # With a single block this is empty, and Spark optimizes away the carry and its join.
    boundary_hashes = [
        first_key_hash
        for block, first_key_hash in first_key_hashes.items()
        if block > 0
    ]

    carry_columns = [
        measure.aggregate(name).over(carry_window).alias(name)
        for name, measure in measures.items()
    ]
    carry = (
        partitioned.withColumn("_key", struct(*keys))
        .filter(xxhash64("_key").isin(boundary_hashes))
        .groupBy("_block", "_key")
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        .select("_block", "_key", struct(*carry_columns).alias("_carry"))
    )
    # Use one partition per block. The window's hash partitioning could send several blocks of a hot key to one task.
    repartitioned = partitioned.repartitionById(block_count, "_block").withColumn(
        "_key", struct(*keys)
    )
    with_carry = repartitioned.join(broadcast(carry), ["_block", "_key"], "left")
    return with_carry.withColumns(result_columns).drop("_block", "_key", "_carry")


def _partition_into_blocks(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> tuple[DataFrame, dict[int, int]]:
    """Assign each row a ``_block`` and collect the hash of each block's first key, in a single job.

    Range boundaries are sampled, so the rows are materialized to give every consumer the same blocks.
    """
    # Break ties by input partition ID so that rows with equal key and sort values can still be split.
    blocks = (
        rows.withColumn("_block", spark_partition_id())
        .repartitionByRange(*keys, *order, "_block")
        .withColumn("_block", spark_partition_id())
    )
    if keys:
        blocks = blocks.sortWithinPartitions(*keys)
    # The lower 33 bits of this ID are the row index within the partition.
    blocks = blocks.withColumn("_is_first", monotonically_increasing_id() % 2**33 == 0)
    first_key_entry = when(col("_is_first"), array("_block", xxhash64(struct(*keys))))
    partitioned, first_keys_json = materialize_and_aggregate(
        blocks, to_json(collect_list(first_key_entry))
    )
    return partitioned.drop("_is_first"), dict(json.loads(first_keys_json))


def _size_in_bytes(field: StructField) -> Column:
    """Estimate a value's size in bytes: a fixed size, plus the length of string or nested values."""
    fixed_bytes = lit(16).cast("bigint")
    if isinstance(field.dataType, NumericType | TimestampType):
        return fixed_bytes
    return fixed_bytes + zeroifnull(octet_length(col(field.name).cast("string")))
