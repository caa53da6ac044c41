"""Tests for MinHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from cartflow.llm.corpus import filter_kept_documents, scratch_tables
from cartflow.llm.minhash import MinHash, near_duplicate_groups
from cartflow.llm.stars import star_components
from tests.llm.texts import (
    make_documents_df,
    generate_text,
    make_df_from_tuples,
    add_conflicting_columns,
)
from tests.support import collect_multiset, values


def shingle_set(text, shingle_size):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_clusters(texts, shingle_size):
    shingles = [shingle_set(text, shingle_size) for text in texts]
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 80 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.usefixtures("like_a_cluster")
def test_clusters_match_brute_force_with_small_block_size(spark):
    dense_cluster = [
        apply_random_edits(generate_text(100, 1), seed % 9, seed) for seed in range(150)
    ]
    near_misses = [
        apply_random_edits(generate_text(100, 2), 3, seed) for seed in range(60)
    ]
    chain = [
        " ".join(generate_text(400, 3).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    texts = (
        dense_cluster
        + near_misses
        + chain
        + [
            f"{generate_text(60, 4)} {generate_text(20, seed)}"
            for seed in range(10, 50)
        ]
    )
    random.Random(0).shuffle(texts)
    clusters = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)),
        MinHash(shingle_words=2),
        block_size=12,
    )
    assert sorted(values(clusters.drop("row_key"))) == brute_force_clusters(texts, 2)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(120_000, 5)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "one\x0b"),
        (6, "É"),
        (7, "é"),
        (8, "a\xa0b"),
    ]
    rows += [
        (10, "a b c d e"),
        (11, "a b c d e f"),
        (12, "p q r s"),
        (13, "p q r s t"),
        (None, "p q r s"),
    ]
    rows += [
        (14, long_text),
        (15, apply_random_edits(long_text, 9, 0)),
        (16, "same row"),
        (16, "same row"),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows), "node", "digest", "payload", "kept"
    )
    clusters = near_duplicate_groups(docs, MinHash(shingle_words=2))
    assert collect_multiset(
        clusters, "doc_id", "n_shingles", "component_id"
    ) == Counter(
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (8, 1, 8),
        ]
        + [
            (10, 4, 10),
            (11, 5, 10),
            (12, 3, 12),
            (13, 4, 13),
            (None, 3, 12),
            (16, 1, 16),
            (16, 1, 16),
        ]
        + [(doc_id, len(shingle_set(dict(rows)[doc_id], 2)), 14) for doc_id in (14, 15)]
    )
    assert collect_multiset(filter_kept_documents(docs, clusters), "doc_id") == Counter(
        [1, 2, 3, 4, 6, 7, 8, 10, 12, 13, 14, 16]
    )


@pytest.mark.parametrize(
    "text",
    ["", "a b", "a b c d e", "a" + " " * 600_000 + "b", generate_text(150_000, 6)],
    ids=len,
)
def test_shingles_cover_full_text(text):
    assert len(MinHash().shingles(text.encode())) == len(shingle_set(text, 5))


def test_signatures_estimate_jaccard_similarity():
    minhash, errors = MinHash(shingle_words=2), []
    for seed in range(200):
        pair = [
            generate_text(200, seed),
            apply_random_edits(generate_text(200, seed), 11, seed),
        ]
        left, right = (shingle_set(text, 2) for text in pair)
        signatures = (
            minhash.sketch(pa.array(pair, pa.binary())).field("signature").to_pylist()
        )
        errors.append(
            np.mean([a == b for a, b in zip(*signatures)])
            - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.007 and np.std(errors) < 0.03


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(7).sample(range(-10, 30), 40)
    edges = [
        *pairwise(path_nodes),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
    ]
    with scratch_tables(spark, "test") as store:
        components = dict(
            values(
                star_components(
                    make_df_from_tuples(spark, edges, "a bigint, b bigint"), store
                )
            )
        )
    assert components == dict.fromkeys(path_nodes, -10) | dict.fromkeys(
        [*range(1000, 1300), 2000], 1000
    )
