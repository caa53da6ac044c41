"""Document quality scoring with a naive Bayes SVM (NBSVM) over word and word-shape n-grams."""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from cartflow.llm.hashing import ngram_hashes, chunk_text, word_hashes
from cartflow.llm.linear import fit_hinge
from cartflow.llm.ngram_classifier import (
    MAX_INDICATORS,
    MAX_ROWS,
    NgramClassifier,
    TrainingConfig,
    train,
)

_LONGEST_WORD_NGRAM = 2
_LONGEST_SHAPE_NGRAM = 4
_ECHO_DISTANCE = 3

_CHARACTER_CLASSES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
)


def word_and_shape_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield hashes of the text's word n-grams and word-shape n-grams, one chunk at a time.

    A word's shape encodes its case, digits and punctuation ("Hello!!" becomes "Aa!"), and whether it repeats one of the
    previous few words. Shapes capture all-caps text, markup and repetition in any language, even for
    out-of-vocabulary words.
    """
    for chunk in chunk_text(
        text.encode(), overlap=_LONGEST_SHAPE_NGRAM + _ECHO_DISTANCE
    ):
        words = word_hashes(chunk.lower())
        char_classes = np.frombuffer(
            b" " + chunk.translate(_CHARACTER_CLASSES), np.uint8
        )
        shapes = ~word_hashes(
            char_classes[1:].compress(char_classes[1:] != char_classes[:-1]).tobytes()
        )
        for distance in range(1, _ECHO_DISTANCE + 1):
            shapes[distance:] += words[distance:] == words[:-distance]
        yield np.concatenate(
            ngram_hashes(words, _LONGEST_WORD_NGRAM)
            + ngram_hashes(shapes, _LONGEST_SHAPE_NGRAM)
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 0.1,
    max_rows: int = MAX_ROWS,
    max_indicators: int = MAX_INDICATORS,
) -> NgramClassifier:
    """Train a hinge-loss classifier on n-gram indicators scaled by their log-count ratios. Label 1 is good quality.

    ``cost`` trades off margin violations against regularization. The score is the sigmoid of the margin: it is 0.5 on
    the decision boundary, but is not a calibrated probability. See ``ngram_classifier.train`` for sample size limits
    and label edge cases.
    """
    config = TrainingConfig(
        word_and_shape_ngrams, partial(fit_hinge, cost=cost), max_features=16_000
    )
    return train(docs, labels, config, max_rows, max_indicators)
