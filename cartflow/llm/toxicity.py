"""Toxicity scoring with character n-grams, which also match inflected, compound and misspelled abusive terms."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from cartflow.llm.hashing import ngram_hashes
from cartflow.llm.linear import fit_logistic
from cartflow.llm.ngram_classifier import (
    MAX_INDICATORS,
    MAX_ROWS,
    NgramClassifier,
    TrainingConfig,
    train,
)

_SHORTEST_NGRAM, _LONGEST_NGRAM = 3, 6


def character_ngrams(text: str, window: int = 2**18) -> Iterator[np.ndarray]:
    """Yield hashes of all character n-grams of the lowercased text in positional order, one window at a time.

    The text is padded with a space at each end, and control characters are treated as spaces.
    """
    padded = f" {text.lower()} "
    for start in range(0, len(padded), window):
        code_points = np.frombuffer(
            padded[start : start + window + _LONGEST_NGRAM - 1].encode("utf-32-le"),
            np.uint32,
        )
        normalized = np.maximum(code_points, ord(" "), dtype=np.uint64)
        hashes_by_length = ngram_hashes(normalized, _LONGEST_NGRAM)[
            _SHORTEST_NGRAM - 1 :
        ]
        num_positions = len(hashes_by_length[-1])
        hashes_by_position = np.stack(
            [hashes[:num_positions] for hashes in hashes_by_length], axis=1
        )
        yield np.concatenate(
            [
                hashes_by_position.ravel(),
                *(hashes[num_positions:] for hashes in hashes_by_length),
            ]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    penalty: float = 1.0,
    max_rows: int = MAX_ROWS,
    max_indicators: int = MAX_INDICATORS,
    passage_characters: int = 1024,
) -> NgramClassifier:
    """Train a logistic regression on character n-grams scaled by their log-count ratios. Label 1 is toxic.

    Only n-grams that are several times more frequent in toxic texts are selected as features, so surrounding benign
    text does not dilute the score. A text's score is capped at that of its most toxic passage of ``passage_characters``
    characters, so weak signals scattered across a long text do not accumulate into a false positive. See
    ``ngram_classifier.train`` for sample size limits and label edge cases.
    """
    config = TrainingConfig(
        character_ngrams,
        partial(fit_logistic, penalty=penalty),
        max_features=32_000,
        min_ratio=1.0,
    )
    model = train(docs, labels, config, max_rows, max_indicators)
    return model._replace(
        passage_ngrams=passage_characters * (_LONGEST_NGRAM - _SHORTEST_NGRAM + 1)
    )


def drop_toxic(
    docs: DataFrame, model: NgramClassifier, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose full ``text`` scores at or below ``threshold``, preserving duplicates and all columns.

    The bound is inclusive, so by default a model trained without labels drops nothing. Null text is scored as empty.
    """
    return docs.filter(model.score(docs["text"]) <= threshold)
