"""Exact top-k inner product search that prunes candidates using coarse-to-fine vector segment statistics.

Over a segment of ``n`` components, the squared distance between two vectors is at least ``n * (mean_diff^2 + std_diff^2)``
(Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding", CVPR 2012). Since
``dot(q, x) = (|q|^2 + |x|^2 - distance^2) / 2``, this also gives an upper bound on the inner product. Pairs whose bound
is below the query's k-th best score are pruned; only those that pass the finest level are scored exactly.

Queries and candidates are split into blocks of bounded size. Each tile (one query block paired with one candidate
block) is searched within a single task.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from cartflow.llm.corpus import shuffle_partitions

# Batch sizes: the number of queries and candidates whose bounds are held in memory at once.
_QUERY_STEP, _CANDIDATE_STEP = 256, 2048

# Bounds are relaxed by this fraction of the squared norms, well above any floating-point rounding error.
_TOLERANCE = 1e-9

_INT64_LIMITS = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null, non-finite or overflows int64."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 2**21
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; others are ignored. Ties go to the smaller id, and a
    query never matches its own id. Integer vectors produce exact integer scores that saturate at the int64 limits.
    Rows are dropped if their id, vector or any component is null or non-finite. Shorter vectors are zero-padded.
    Queries are deduplicated but candidates are not, so a duplicate candidate can be returned once per occurrence.
    ``block_values`` is the number of components per block. It controls task memory and never affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, numeric_type
    ).distinct(), _filter_valid_vectors(candidates, numeric_type)

    num_partitions = shuffle_partitions(candidates.sparkSession)
    query_value_count, query_count = _count_values_and_rows(queries)
    num_candidate_blocks = max(
        math.ceil(_count_values_and_rows(candidates)[0] / block_values), 1
    )
    blocks_for_parallelism = min(
        math.ceil(num_partitions / num_candidate_blocks),
        math.ceil(query_count / _QUERY_STEP),
    )
    num_query_blocks = max(
        math.ceil(query_value_count / block_values), blocks_for_parallelism, 1
    )

    def group_by_tile(
        df: DataFrame,
        num_blocks: int,
        stride: int,
        num_other_blocks: int,
        other_stride: int,
    ):
        first_tile = pmod(xxhash64("vec_id", "embedding"), lit(num_blocks)) * stride
        tiles = sequence(
            first_tile,
            first_tile + (num_other_blocks - 1) * other_stride,
            lit(other_stride),
        )
        return (
            df.withColumn("tile", explode(tiles))
            .repartition(num_partitions, "tile")
            .groupBy("tile")
        )

    hashed_queries = queries.withColumn("query_hash", xxhash64("embedding"))
    top_k_per_tile = (
        group_by_tile(
            hashed_queries,
            num_query_blocks,
            num_candidate_blocks,
            num_candidate_blocks,
            1,
        )
        .cogroup(
            group_by_tile(
                candidates,
                num_candidate_blocks,
                1,
                num_query_blocks,
                num_candidate_blocks,
            )
        )
        .applyInArrow(
            partial(_search_tile, k),
            f"query_id bigint, query_hash bigint, vec_id bigint, score {numeric_type}",
        )
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = top_k_per_tile.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute segment means and standard deviations, scaled by sqrt(segment length), per level from coarse to fine.

    This transform preserves norms and never increases distances, so its inner products upper-bound the original ones.
    """
    dim = vectors.shape[1]
    levels, segment_length = [], 2
    while not levels or segment_length < dim:
        padded = np.pad(
            vectors.astype(np.float64), ((0, 0), (0, -dim % segment_length))
        )
        segments = padded.reshape(len(vectors), -1, segment_length)
        levels.append(
            np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            * math.sqrt(segment_length)
        )
        segment_length *= 4
    return levels[::-1]


def compute_candidate_mask(
    queries: list[np.ndarray], candidates: list[np.ndarray], thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of the query-candidate pairs whose upper bound meets the query's score threshold.

    Both sides come from ``segment_statistics``. Each level skips candidates already pruned for every query.
    """
    squared_norms = (
        np.square(queries[0]).sum(axis=1) + np.square(candidates[0]).sum(axis=1).max()
    )
    relaxed_thresholds = (thresholds - _TOLERANCE * squared_norms)[:, None]
    active_indices = np.arange(len(candidates[0]))
    active_mask = np.ones((len(relaxed_thresholds), len(active_indices)), bool)
    for query_level, candidate_level in zip(queries, candidates):
        active_mask &= (
            query_level @ candidate_level[active_indices].T >= relaxed_thresholds
        )
        has_active_pair = active_mask.any(axis=0)
        active_indices = active_indices[has_active_pair]
        active_mask = active_mask.compress(has_active_pair, axis=1)
    pair_mask = np.zeros((len(relaxed_thresholds), len(candidates[0])), bool)
    pair_mask[:, active_indices] = active_mask
    return pair_mask


def _filter_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    df = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast(f"array<{numeric_type}>")
    )
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return df.filter(col("vec_id").isNotNull() & is_finite)


def _count_values_and_rows(df: DataFrame) -> tuple[int, int]:
    """Return the value count (vector components plus ids) and the row count."""
    return tuple(df.agg(zeroifnull(F.sum(size("embedding") + 1)), count("*")).first())


def _search_tile(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the top ``k`` candidates for each query within one tile."""
    candidates = candidates.sort_by("vec_id")
    dim = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 1
        for table in (queries, candidates)
    )
    query_matrix = _to_matrix(queries["embedding"], dim)
    candidate_matrix = _to_matrix(candidates["embedding"], dim)
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    empty_ids = np.empty(0, np.int64)
    empty_scores = np.empty(0, candidate_matrix.dtype)
    top_ids = [empty_ids] * len(query_matrix)
    top_scores = [empty_scores] * len(query_matrix)
    thresholds = np.full(len(query_matrix), -np.inf)
    score_fn = (
        _saturating_product
        if _may_overflow(query_matrix, candidate_matrix)
        else np.matmul
    )
    query_batch_stats = {
        start: segment_statistics(query_matrix[start:][:_QUERY_STEP])
        for start in range(0, len(query_matrix), _QUERY_STEP)
    }

    for offset in range(0, len(candidate_matrix), _CANDIDATE_STEP):
        vectors = candidate_matrix[offset:][:_CANDIDATE_STEP]
        ids = candidate_ids[offset:][:_CANDIDATE_STEP]
        candidate_levels = segment_statistics(vectors)
        for start, query_levels in query_batch_stats.items():
            for query_idx, mask in enumerate(
                compute_candidate_mask(
                    query_levels, candidate_levels, thresholds[start:][:_QUERY_STEP]
                ),
                start,
            ):
                candidate_indices = np.flatnonzero(mask & (ids != query_ids[query_idx]))
                scores = score_fn(
                    vectors.take(candidate_indices, axis=0), query_matrix[query_idx]
                )
                meets_threshold = scores >= thresholds[query_idx]
                scores = np.concatenate(
                    [top_scores[query_idx], scores[meets_threshold]]
                )
                match_ids = np.concatenate(
                    [top_ids[query_idx], ids[candidate_indices[meets_threshold]]]
                )
                top_indices = np.lexsort((~match_ids, scores))[::-1][:k]
                top_ids[query_idx], top_scores[query_idx] = (
                    match_ids[top_indices],
                    scores[top_indices],
                )
                if len(top_indices) == k:
                    thresholds[query_idx] = scores[top_indices[-1]]

    query_indices = np.repeat(
        np.arange(len(query_matrix)), [len(match_ids) for match_ids in top_ids]
    )
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "query_hash": queries["query_hash"].take(query_indices),
            "vec_id": np.concatenate([empty_ids, *top_ids]),
            "score": np.concatenate([empty_scores, *top_scores]),
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return matrix


def _may_overflow(left: np.ndarray, right: np.ndarray) -> bool:
    max_norms = [
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    ]
    return left.dtype == np.int64 and math.prod(max_norms) >= 2.0**62


def _saturating_product(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.clip(
        vectors.astype(object) @ query.astype(object),
        _INT64_LIMITS.min,
        _INT64_LIMITS.max,
    ).astype(np.int64)
