"""Mix data sources according to target weights that change during training.

A source's *schedule* lists its weights at evenly spaced points from the start of training to the end, with linear
interpolation between them. The total area under the schedule sets the source's share of the words, and the cumulative
area sets how many have been consumed at each point. Inverting this CDF gives each document its *position* in training,
from 0 to 1. Only built-in Spark SQL functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from cartflow.llm import corpus
from cartflow.operators.skew import aggregate_preceding_rows, over_rows_so_far, total
from cartflow.runtime import materialize

# Assign several blocks of documents to each task to balance task sizes.
_BLOCKS_PER_TASK = 8


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to sources in code point order, nulls last. Returns ``source``, ``weights``."""
    sources = docs.select("source").distinct()
    ranked = aggregate_preceding_rows(
        sources, [], [asc_nulls_last("source")], rank=total(lit(1))
    )
    lookup = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return ranked.select(
        "source",
        get(lookup, (col("rank") % len(schedules)).cast("int")).alias("weights"),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document appears in training. ``schedules`` has one row per ``source``.

    ``budget`` times the total word count is allocated to sources by mean weight. Each is capped at ``max_epochs`` times
    its own word count, and the excess is redistributed. A source is read repeatedly in a seeded random order until it
    is within half a document of its target. The plan does not depend on input partitioning.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    the words ``taken``, the ``positions`` of its copies, and ``row_key``. Null is treated as a regular source, and each
    row counts as a document, even if duplicated or missing an id. Texts without words and sources without a schedule
    are never sampled; null and negative weights count as 0. Other columns are ignored.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be positive."
        )
    n_words = regexp_count(corpus.null_to_empty("text"), lit(corpus.WORD_PATTERN)).cast(
        "bigint"
    )
    sizes = materialize(
        docs.select(
            corpus.row_key(docs).alias("row_key"),
            _source_join_key(),
            n_words.alias("size"),
        )
    )
    sources = corpus.prepare_lookup(
        _with_targets(_source_totals(sizes, schedules), budget, max_epochs)
    )

    epochs = sequence(lit(0), lit(math.ceil(max_epochs) - 1))
    midpoints = transform(
        epochs,
        lambda epoch: epoch * col("source_size") + col("before") + col("size") / 2,
    )
    selected = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    return (
        _with_word_offsets(sizes.join(sources, "origin"), seed)
        .withColumn(
            "positions",
            transform(
                selected, lambda offset: _schedule_inverse_cdf(offset / col("target"))
            ),
        )
        .withColumn("taken", col("size") * size("positions"))
        .select(
            "row_key.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "taken",
            "positions",
            "row_key",
        )
    )


def apply_curriculum(
    docs: DataFrame, plan: DataFrame, position_column: str | None = "position"
) -> DataFrame:
    """Return one row per planned copy, with all columns of ``docs``, range-sorted by position.

    The position is written to ``position_column``, replacing any existing column, unless it is None. Ties are broken
    by source and id. Rows with the same id, text and source are treated as interchangeable.
    """
    join_keys = ["origin", "row_key"]
    payloads = docs.select(
        _source_join_key(),
        corpus.row_key(docs).alias("row_key"),
        struct("*").alias("document"),
    )
    copies = plan.select(
        _source_join_key(), "row_key", explode("positions").alias("position")
    )
    ordered = copies.join(payloads.dropDuplicates(join_keys), join_keys).orderBy(
        "position", *join_keys
    )
    if position_column:
        ordered = ordered.withColumn(
            "document", col("document").withField(position_column, col("position"))
        )
    return ordered.select("document.*")


def with_sequence(df: DataFrame) -> DataFrame:
    """Add or replace ``sequence``, a zero-based row number ordered by Parquet file name and row index.

    Spark writes sorted rows to files in name order but reads files in any order; this recovers the training order.
    The column is null for rows that are not read directly from files.
    """
    try:
        meta = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn("sequence", lit(None).cast("bigint"))
    rows = df.select(
        struct("*").alias("document"),
        meta.file_path.alias("file"),
        meta.row_index.alias("row"),
    )
    offsets = aggregate_preceding_rows(
        rows.groupBy("file").count(), [], ["file"], start=total("count")
    )
    numbered = col("document").withField("sequence", col("start") + col("row"))
    return (
        rows.join(corpus.prepare_lookup(offsets), "file")
        .select(numbered.alias("document"))
        .select("document.*")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _source_totals(doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute each source's document and word counts, ``weights``, cumulative ``areas`` and mean ``weight``."""
    clamped = transform(
        col("weights").cast("array<double>"), lambda weight: greatest(weight, lit(0.0))
    )
    constant_schedule = array_repeat(zeroifnull(get(clamped, 0)), 2)
    weights = col("weights")
    areas = aggregate(
        sequence(lit(1), size(weights) - 1),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    return materialize(
        doc_sizes.groupBy("origin")
        .agg(count("*").alias("documents"), F.sum("size").alias("source_size"))
        .join(
            schedules.groupBy(_source_join_key()).agg(
                F.max("weights").alias("weights")
            ),
            "origin",
            "left",
        )
        .withColumn(
            "weights", when(size(clamped) > 1, clamped).otherwise(constant_schedule)
        )
        .withColumn("areas", areas)
        .withColumn("weight", element_at("areas", -1) / (size("areas") - 1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count and the number of ``blocks`` to split it into.

    Uses water-filling: sources reach their caps in order of limit / weight. Assuming any source is the first uncapped
    one, remaining words / remaining weight is a lower bound on the true rate, and the largest bound equals that rate.
    """
    limit = col("source_size") * float(max_epochs)
    has_weight = col("weight") > 0
    total_docs, total_words, total_limit = (
        sources.agg(
            F.sum("documents"),
            F.sum("source_size"),
            F.sum(when(has_weight, limit)).alias("limits"),
        )
        .fillna(0)
        .first()
    )
    uncapped_totals = over_rows_so_far(
        sources.filter(has_weight).select("origin", "weight", limit.alias("limit")),
        [],
        [desc(col("limit") / col("weight")), "origin"],
        open_limits=total("limit"),
        open_weight=total("weight"),
    )
    remaining_words = budget * total_words - (total_limit - col("open_limits"))
    rate = (
        uncapped_totals.agg(F.max(remaining_words / col("open_weight"))).first()[0]
        or 0.0
    )

    block_size = max(
        total_docs
        / (_BLOCKS_PER_TASK * corpus.shuffle_partitions(sources.sparkSession)),
        1,
    )
    return sources.withColumns(
        {
            "target": least(limit, rate * col("weight")),
            "blocks": ceil(col("documents") / block_size),
        }
    )


def _with_word_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``before``, the number of words preceding each document in its source's random order.

    Documents are ordered by hash, so hash ranges split a large source into evenly sized blocks. Documents are shuffled
    once, by block, and the prefix sum across blocks needs only one total per block.
    """
    sort_key = corpus.uniform_hash(lit(seed), "row_key")
    docs = docs.withColumns(
        {"lottery": sort_key, "block": floor(sort_key * col("blocks"))}
    )
    block_sizes = docs.groupBy("origin", "block").agg(F.sum("size").alias("block_size"))
    block_offsets = aggregate_preceding_rows(
        block_sizes, ["origin"], ["block"], block_start=total("block_size")
    )
    block_window = Window.partitionBy("origin", "block").orderBy("lottery", "row_key")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    word_offset = col("block_start") + zeroifnull(F.sum("size").over(preceding_window))
    return docs.join(block_offsets, ["origin", "block"]).withColumn(
        "before", word_offset
    )


def _schedule_inverse_cdf(fraction: Column) -> Column:
    """Return the position where the schedule's piecewise quadratic area reaches ``fraction`` of its total."""
    weights, areas = col("weights"), col("areas")
    n_segments = size(areas) - 1
    target_area = fraction * areas[n_segments]
    segment = (
        least(size(F.filter(areas, lambda area: area <= target_area)), n_segments) - 1
    )
    start = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    remainder = target_area - areas[segment]
    weight_at_target = sqrt(greatest(start * start + 2 * slope * remainder, lit(0.0)))
    return (
        segment
        + coalesce(try_divide(2 * remainder, start + weight_at_target), lit(0.0))
    ) / n_segments
