"""Link similar members within groups of any size, without emitting every similar pair.

A task searches one *tile* of a group at a time and emits one edge per member. Most groups fit in a single tile. Larger
groups are split into blocks, with a few *anchor* members replicated to every block so that large duplicate clusters
connect in linear time. A group's largest connected component is its *core*. A second pass compares non-core members
with all other members, one block pair at a time. Similar members therefore always end up connected, and no task holds
more than two blocks.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cartflow.llm import corpus

# Takes a tile's payloads and returns a function that tests which candidates are similar to a given member.
Comparer = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

_NUM_ANCHORS = 8
_TILE_KEYS = ("group", "low", "high")
_LINK_COLUMNS = ("group", "blocks", "node", "weight", "root")


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparer: Comparer,
    block_weight: int,
    materializer: corpus.Materializer,
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all similar pairs within the groups.

    ``members`` has the bigint columns ``group``, ``node`` and ``weight`` (the member's contribution to block size).
    ``payloads`` maps each ``node`` to the binary ``payload`` to compare.
    """
    group_stats = corpus.prepare_lookup(
        members.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            ceil(F.sum("weight") / block_weight).alias("blocks"),
        )
        .filter(col("size") > 1)
    )
    is_anchor = (col("blocks") > 1) & (
        pmod(xxhash64("node", "group"), "size") < _NUM_ANCHORS
    )
    block_ids = when(is_anchor, _index_range(col("blocks"))).otherwise(
        array(_node_block_id("blocks"))
    )
    block_members = members.join(group_stats, "group").withColumn(
        "block", explode(block_ids)
    )
    tiles = block_members.withColumns(
        {"low": col("block"), "high": col("block"), "follows": ~is_anchor}
    )
    links = materializer(_search_tiles(tiles, payloads, comparer))

    multi_block_links = links.filter(col("blocks") > 1)
    unresolved = corpus.prepare_lookup(
        _find_core_components(multi_block_links, block_weight)
    )
    if not unresolved.isEmpty():
        links = links.union(
            _search_tiles(
                _build_remaining_tiles(multi_block_links.join(unresolved, "group")),
                payloads,
                comparer,
            )
        )
    return links.select("node", "root")


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _node_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), num_blocks_col)


def _find_core_components(links: DataFrame, block_weight: int) -> DataFrame:
    """Return the ``core`` root and the core and non-core block counts for each group with multiple components."""
    return (
        links.groupBy("group", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            max_by("root", "weight").alias("core"),
            ceil(F.max("weight") / block_weight).alias("core_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
                "rest_blocks"
            ),
        )
        .filter(col("rest_blocks") > 0)
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every block pair that includes its own block and at least one non-core block."""
    in_core = col("root") == col("core")
    non_core_blocks = col("rest_blocks")
    block_id = when(in_core, non_core_blocks + _node_block_id("core_blocks")).otherwise(
        _node_block_id("rest_blocks")
    )
    paired_block_ids = _index_range(
        when(in_core, non_core_blocks).otherwise(non_core_blocks + col("core_blocks"))
    )
    return (
        members.withColumn("block", block_id)
        .withColumn("partner", explode(paired_block_ids))
        .withColumns(
            {
                "low": least("block", "partner"),
                "high": greatest("block", "partner"),
                "follows": in_core,
            }
        )
    )


def _search_tiles(
    tiles: DataFrame, payloads: DataFrame, comparer: Comparer
) -> DataFrame:
    """Label each tile member with its ``root``, the first member of its connected component within the tile."""
    return (
        tiles.join(payloads, "node")
        .select(*_TILE_KEYS, "blocks", "block", "node", "weight", "payload", "follows")
        .repartition(corpus.shuffle_partitions(tiles.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "follows", "node")
        .drop("follows")
        .mapInArrow(
            partial(_link_partition, comparer),
            ", ".join(f"{name} bigint" for name in _LINK_COLUMNS),
        )
    )


def _link_partition(
    comparer: Comparer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch.columns
                )
            )

    def iter_links() -> Iterator[tuple]:
        for (group, low, high), tile in itertools.groupby(
            iter_rows(), lambda row: row[: len(_TILE_KEYS)]
        ):
            *_, block_counts, block_ids, nodes, weights, payloads = zip(*tile)
            roots = _find_component_roots(
                comparer(payloads), np.array(block_ids), within_blocks=low == high
            )
            yield from zip(
                itertools.repeat(group),
                block_counts,
                nodes,
                weights,
                (nodes[root] for root in roots),
            )

    links = iter_links()
    while chunk := list(itertools.islice(links, 10_000)):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)],
            names=list(_LINK_COLUMNS),
        )


def _find_component_roots(
    is_similar: Callable[[int, np.ndarray], np.ndarray],
    block_ids: np.ndarray,
    within_blocks: bool,
) -> list[int]:
    """Find each member's component root. Only unvisited members are tested, so duplicates cost one comparison each."""
    roots = np.full(len(block_ids), -1)
    for root in range(len(block_ids)):
        if roots[root] >= 0:
            continue
        roots[root], frontier = root, [root]
        while frontier and len(candidates := np.flatnonzero(roots < 0)):
            member = frontier.pop()
            if not within_blocks:
                candidates = candidates[block_ids[candidates] != block_ids[member]]
            neighbors = candidates[is_similar(member, candidates)]
            roots[neighbors] = root
            frontier += neighbors.tolist()
    return roots.tolist()
