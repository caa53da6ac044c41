"""Tests for the toxicity and quality classifiers and their solvers. Toxic and low-quality examples are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from cartflow.llm import linear, ngram_classifier
from cartflow.llm.corpus import LABELS
from cartflow.llm.hashing import distinct
from cartflow.llm.ngram_classifier import NgramClassifier, TrainingConfig
from cartflow.llm.quality import train_quality
from cartflow.llm.queries import quality_scores, toxicity_scores
from cartflow.llm.toxicity import character_ngrams, drop_toxic, train_toxicity
from tests.llm.texts import (
    make_documents_df,
    generate_text,
    make_df_from_tuples,
    add_conflicting_columns,
)
from tests.support import pairwise_auc, sample_dir, values

LABEL_SCHEMA = "doc_id bigint, label int"


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "accuracy"),
    [(toxicity_scores, "toxic", 5, 0, 0.98), (quality_scores, "quality", 3, 1, 0.99)],
)
def test_held_out_accuracy(spark, query, label, folds, fold, accuracy):
    scores = query(spark, sample_dir("sf0.1")).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    holdout = scores[scores.held_out].merge(
        LABELS.read(spark, sample_dir("sf0.1")).toPandas()
    )
    assert (holdout.predicted == holdout[label]).mean() >= accuracy
    assert pairwise_auc(holdout[label], holdout.score) >= 0.97


@pytest.mark.parametrize(
    ("train", "mark"),
    [(train_toxicity, "you Blorfhead"), (train_quality, "see Figure 12.")],
)
def test_edge_case_rows_are_scored_on_full_text(spark, train, mark):
    texts = [
        (doc_id, f"{generate_text(30, doc_id)} {mark * (doc_id % 2)}")
        for doc_id in range(200)
    ]
    dirty_labels = [
        (None, 1),
        (200, None),
        (201, 7),
        (202, 0),
        (202, 1),
        (0, 0),
        (999, 1),
    ]
    labels = make_df_from_tuples(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(200)] + dirty_labels,
        LABEL_SCHEMA,
    )
    docs = make_documents_df(
        spark, texts + [(doc_id, None) for doc_id in (None, 200, 201, 202)] + texts[:1]
    )
    model = train(
        add_conflicting_columns(docs, "label", "lottery", "features"),
        add_conflicting_columns(labels, "text"),
    )
    assert np.array_equal(model.weights, train(docs.repartition(3), labels).weights)

    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(30, 900)),
        (3, generate_text(30, 900)),
        (None, f"{generate_text(99_000, 1)} {mark}"),
    ]
    test_docs = add_conflicting_columns(make_documents_df(spark, rows), "score")
    null_score, empty_score, negative_score, duplicate_score, positive_score = values(
        test_docs, model.score("text")
    )
    assert (
        null_score == empty_score
        and negative_score == duplicate_score < 0.5 < positive_score
    )
    assert values(drop_toxic(test_docs, model), "doc_id", "score") == [
        (doc_id, "decoy") for doc_id in (1, 2, 3, 3)
    ]


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
def test_training_handles_empty_and_single_class_labels(spark, train):
    docs = make_documents_df(spark, [(1, "some text"), (2, None)])
    for labels, expected_sign in (([], 0), ([(1, 0)], -1), ([(1, 1)], 1)):
        scores = values(
            docs,
            train(docs, make_df_from_tuples(spark, labels, LABEL_SCHEMA)).score("text"),
        )
        assert list(np.sign(np.array(scores) - 0.5)) == [expected_sign, expected_sign]


def test_training_sample_respects_row_and_indicator_limits(spark):
    docs = make_documents_df(
        spark,
        [
            (doc_id, f"{'zzz ' * (doc_id % 2)}{chr(0x4E00 + doc_id)}")
            for doc_id in range(2000)
        ],
    )
    labels = make_df_from_tuples(
        spark, [(doc_id, doc_id % 2) for doc_id in range(2000)], LABEL_SCHEMA
    )
    sample_sizes = []

    def record_sample_size(rows, ratios, classes):
        sample_sizes.append(len(classes))
        return ratios, 0.0

    for max_indicators in (10**6, 400):
        ngram_classifier.train(
            docs,
            labels,
            TrainingConfig(character_ngrams, record_sample_size, 100),
            300,
            max_indicators,
        )
    assert sample_sizes == [300, pytest.approx(100, abs=25)]


def test_log_count_ratios_match_naive_bayes(spark):
    docs = make_documents_df(
        spark,
        [
            (doc_id, f"{'zzz ' * (doc_id < 12)}{chr(0x4E00 + doc_id)}")
            for doc_id in range(40)
        ],
    )
    model = train_toxicity(
        docs,
        make_df_from_tuples(
            spark, [(doc_id, int(doc_id < 10)) for doc_id in range(40)], LABEL_SCHEMA
        ),
    )
    assert list(model.ratios) == pytest.approx([np.log((10.25 / 10) / (2.75 / 30))] * 6)


def test_weak_features_accumulate_at_any_offset_but_not_across_passages(spark):
    markers = ["#1#", "#2#", "#3#"]
    slots = np.array(
        [
            next(character_ngrams(marker))[1] >> (64 - ngram_classifier.SLOT_BITS)
            for marker in markers
        ]
    )
    model = NgramClassifier(
        character_ngrams, slots, np.ones(3), np.ones(3), -2.5, passage_ngrams=4096
    )
    same_passage_texts = [
        "x" * start + " ".join(markers) + "x" * 3000
        for start in (0, 505, 1018, 2**18 - 6)
    ]
    texts = [*same_passage_texts, ("x" * 1100).join(markers), markers[0] * 500, None]
    scores = values(
        make_documents_df(spark, list(enumerate(texts))), model.score("text")
    )
    assert scores == pytest.approx(
        linear.sigmoid(np.array([3, 3, 3, 3, 1, 1, 0]) - 2.5)
    )


def test_windowing_preserves_all_character_ngrams():
    text = generate_text(300, 0)
    ngrams = {
        f" {text} "[start : start + size]
        for size in range(3, 7)
        for start in range(len(text) + 3 - size)
    }
    assert len(distinct(character_ngrams(text, window=50), np.uint64)) == len(ngrams)


@pytest.fixture
def noisy_problem():
    rng = np.random.default_rng(0)
    matrix = rng.random((3000, 12)) < 0.2
    scales = rng.normal(size=12)
    labels = (matrix @ scales + rng.normal(size=3000) / 2 > 0).astype(int)
    return (
        linear.Indicators.from_lists(pa.array([np.flatnonzero(row) for row in matrix])),
        matrix,
        scales,
        labels,
    )


def test_logistic_regression_converges(noisy_problem):
    rows, matrix, scales, labels = noisy_problem
    weights, intercept = linear.fit_logistic(rows, scales, labels, penalty=2.0)
    residuals = linear.sigmoid(matrix @ weights + intercept) - labels
    assert np.abs(residuals @ matrix * scales + 2.0 * weights / scales).max() < 0.5


def test_svm_minimizes_regularized_hinge_loss(noisy_problem):
    rows, matrix, scales, labels = noisy_problem
    weights, intercept = linear.fit_hinge(
        rows, scales, labels, cost=0.1, tolerance=1e-4, epochs=2000
    )

    def objective(params):
        margins = (2 * labels - 1) * (matrix * scales @ params[:-1] + params[-1])
        return params @ params / 2 + 0.1 * np.maximum(1 - margins, 0).sum()

    optimum = np.append(weights / scales, intercept)
    assert all(
        objective(optimum + step) > objective(optimum)
        for step in np.random.default_rng(1).normal(0, 0.01, (200, 13))
    )
