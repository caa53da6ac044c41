"""Colocate each session's rows once so that downstream per-session operations need no shuffle.

The session id accounts for most of a shuffled row's size, and compresses only when a session's rows are close together.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, to_binary, when, xxhash64

ROWS_PER_TASK = 250_000

# Sessions with more rows than this are never colocated in a single partition.
LARGE_SESSION_ROWS = 100_000

_MIN_ROWS_PER_TASK = 10_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SessionLayout:
    """Task counts for regular and large sessions, plus the large sessions' id hashes. Affects performance only."""

    tasks: int
    large: tuple[int, ...]
    large_tasks: int = 2

    @classmethod
    def of(cls, rows: DataFrame, size: str | None = None) -> "SessionLayout":
        """Build a layout from session row counts, weighted by ``size`` if given. Only large sessions are collected."""
        session_sizes = rows.groupBy(xxhash64("session_id").alias("session")).agg(
            F.sum(size or lit(1)).alias("size")
        )
        large_session_hash = when(col("size") > LARGE_SESSION_ROWS, col("session"))
        row_counts = dict(
            session_sizes.groupBy(large_session_hash).agg(F.sum("size")).collect()
        )
        regular_row_count = row_counts.pop(None, 0)
        min_tasks = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            regular_row_count // _MIN_ROWS_PER_TASK,
        )
        return cls(
            max(_estimate_num_tasks(regular_row_count), min_tasks),
            tuple(sorted(row_counts)),
            _estimate_num_tasks(sum(row_counts.values())),
        )

    def is_large(self) -> Column:
        """Return a predicate that matches the rows of large sessions."""
        return xxhash64("session_id").isin(*self.large)

    def apply(
        self,
        rows: DataFrame,
        transform: Transform,
        large_transform: Transform | None = None,
    ) -> DataFrame:
        """Colocate each regular session in a single partition and apply ``transform``.

        Large sessions are not repartitioned and use ``large_transform``, which defaults to ``transform``.
        """
        if not self.large:
            return transform(self._gather(rows))
        regular_result = transform(self._gather(rows.filter(~self.is_large())))
        return regular_result.unionByName(
            (large_transform or transform)(rows.filter(self.is_large()))
        )

    def _gather(self, rows: DataFrame) -> DataFrame:
        # Partition by the unpacked id so Spark can reuse the partitioning for per-session aggregations and windows.
        return unpack_ids(pack_ids(rows).repartition(self.tasks, _unpacked_id()))


def pack_ids(rows: DataFrame) -> DataFrame:
    """Convert session ids from hex strings to binary, halving their size."""
    return rows.withColumn("session_id", to_binary("session_id", lit("hex")))


def unpack_ids(rows: DataFrame) -> DataFrame:
    """Convert binary session ids back to hex strings, reversing ``pack_ids``."""
    return rows.withColumn("session_id", _unpacked_id())


def _estimate_num_tasks(rows: int) -> int:
    return max(math.ceil(rows / ROWS_PER_TASK), 2)


def _unpacked_id() -> Column:
    return lower(F.hex("session_id"))
