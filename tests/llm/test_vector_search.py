"""Tests comparing exact top-k vector search with brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from cartflow.llm.vector_search import (
    quantize,
    segment_statistics,
    compute_candidate_mask,
    top_inner_products,
)
from tests.llm.texts import make_df_from_tuples, add_conflicting_columns
from tests.support import values


def make_vectors_df(spark, rows, element_type="bigint"):
    return make_df_from_tuples(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


@pytest.mark.parametrize(
    ("number", "block_values"), [("bigint", 2**21), ("bigint", 2500), ("double", 2**21)]
)
def test_top_k_with_ties_matches_brute_force_across_block_sizes(
    spark, number, block_values
):
    matrix = np.random.default_rng(0).integers(-3, 4, (6000, 11))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()), number)
    expected = []
    for query_id in range(0, 6000, 20):
        scores = matrix @ matrix[query_id]
        top_ids = [
            neighbor_id
            for neighbor_id in np.argsort(-scores, kind="stable")[:6]
            if neighbor_id != query_id
        ][:5]
        expected += [
            (query_id, rank, neighbor_id, scores[neighbor_id])
            for rank, neighbor_id in enumerate(top_ids, 1)
        ]
    assert (
        sorted(
            values(
                top_inner_products(
                    vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, block_values
                )
            )
        )
        == expected
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.01]),
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 1.0, 9.0]),
        (3, [-1.0, 1.0, 9.0]),
    ]
    rows += [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
        (None, [1.0]),
        (9, [1e17]),
    ]
    vectors_df = add_conflicting_columns(
        make_vectors_df(spark, rows, "float"), "tile", "score"
    )
    quantized_df = vectors_df.withColumn("embedding", quantize("embedding", 64))
    assert sorted(
        values(
            top_inner_products(
                quantized_df.filter("vec_id IN (0, 4, 5, 6)"), quantized_df, k=20
            )
        )
    ) == [
        *(
            (0, 1, 9, 2**63 - 1),
            (0, 2, 1, 2048),
            (0, 3, 2, 0),
            (0, 4, 3, -4160),
            (0, 5, 3, -4160),
        )
    ]


def test_upper_bounds_tighten_per_level_and_never_fall_below_exact_score():
    matrix = np.random.default_rng(1).normal(size=(200, 70))
    bounds = [level @ level.T for level in segment_statistics(matrix)] + [
        matrix @ matrix.T
    ]
    assert len(bounds) == 4 and all(
        (coarse >= fine - 1e-9).all() for coarse, fine in zip(bounds, bounds[1:])
    )


def test_candidate_mask_keeps_top_k_and_prunes_most_smooth_vector_pairs():
    matrix = np.random.default_rng(2).normal(size=(2000, 64)).cumsum(axis=1)
    scores = matrix[:50] @ matrix.T
    top_k_thresholds = np.sort(scores)[:, -10]
    candidate_mask = compute_candidate_mask(
        segment_statistics(matrix[:50]), segment_statistics(matrix), top_k_thresholds
    )
    assert (
        candidate_mask[scores >= top_k_thresholds[:, None]].all()
        and candidate_mask.mean() < 0.01
    )
