"""PII detection using weak supervision, with no hand-labelled data.

1. One pass over the texts extracts candidate spans, and regex, gazetteer and context labelers vote on each.
2. Spark counts vote patterns across the corpus. Expectation-maximisation uses the agreement between labelers to
   estimate each one's reliability (Dawid and Skene, 1979), and from that the PII probability of each pattern.
3. A logistic span classifier learns those probabilities from votes, shapes and context words, and makes the prediction.
"""

import re
import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, inline, when, zip_with
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cartflow.llm import corpus, spans
from cartflow.llm.linear import Indicators, fit_logistic, sigmoid
from cartflow.llm.pii_labelers import (
    EXTENDED_KINDS,
    BASE_KINDS,
    LABELERS,
    Candidate,
    find_candidates,
)
from cartflow.runtime import materialize

Labeler = Callable[[Candidate], int]

# Default limit on the number of candidates used to train the span classifier.
MAX_SPANS = 200_000

# The prior is 8 correct votes out of 10. Estimates are clipped so that no labeler is rated worse than chance.
_PRIOR_RELIABILITY = 0.8
_PRIOR_VOTES = 10
_RELIABILITY_RANGE = (0.55, 0.995)

# PII probability of a candidate when all labelers abstain.
_NO_VOTE_PROBABILITY = 0.05

_FEATURE_SLOTS = 2**18
_CANDIDATES_TYPE = "array<struct<kind: string, start: int, end: int, votes: array<tinyint>, features: array<int>>>"


class SpanModel(NamedTuple):
    """The estimated ``reliabilities``, in labeler order, and the span classifier's parameters."""

    reliabilities: np.ndarray
    weights: np.ndarray
    intercept: float


def label_candidates(
    docs: DataFrame, labelers: Sequence[Labeler] = LABELERS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``candidates``: spans with their ``votes`` and hashed ``features``."""
    arrow_type = to_arrow_type(DataType.fromDDL(_CANDIDATES_TYPE))

    def label_span(span: Candidate) -> tuple:
        votes = [labeler(span) for labeler in labelers]
        return span.kind, span.start, span.end, votes, _extract_features(span, votes)

    @arrow_udf(_CANDIDATES_TYPE)
    def labelled_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                [label_span(span) for span in find_candidates(text.as_py())]
                for text in texts
            ),
            arrow_type,
        )

    return docs.select(
        "doc_id", labelled_spans(corpus.to_valid_utf8("text")).alias("candidates")
    )


def estimate_pii_probabilities(
    votes: np.ndarray, reliabilities: np.ndarray
) -> np.ndarray:
    """Estimate the PII probability for each row of votes, assuming labeler errors are independent."""
    return np.where(
        votes.any(axis=1),
        sigmoid(votes @ np.log(reliabilities / (1 - reliabilities))),
        _NO_VOTE_PROBABILITY,
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 1000
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from patterns of ``votes`` and their ``counts``."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(max_iterations):
        probabilities = estimate_pii_probabilities(votes, reliabilities)
        expected_correct = (counts * probabilities) @ (votes > 0) + (
            counts * (1 - probabilities)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(estimate, *_RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-7):
            break
    return reliabilities


def fit_span_model(
    labelled: DataFrame, max_spans: int = MAX_SPANS, penalty: float = 0.1
) -> SpanModel:
    """Fit a span model to the output of ``label_candidates``.

    Reliabilities are estimated from all candidates, aggregated into counts for at most 3^labelers vote patterns. The
    classifier is trained on a hash-based sample of at most ``max_spans`` distinct candidates.
    """
    candidates = labelled.select(inline("candidates")).select("votes", "features")
    pattern_counts = candidates.groupBy("votes").count().collect()
    if not pattern_counts:
        return SpanModel(np.empty(0), np.zeros(_FEATURE_SLOTS), 0.0)
    reliabilities = estimate_reliabilities(*map(np.array, zip(*sorted(pattern_counts))))

    sample = corpus.sample_by_hash(
        candidates.distinct(), "features", max_spans
    ).toArrow()
    targets = estimate_pii_probabilities(
        np.stack(sample["votes"].to_numpy()), reliabilities
    )
    features = Indicators.from_lists(sample["features"])
    return SpanModel(
        reliabilities,
        *fit_logistic(features, np.ones(_FEATURE_SLOTS), targets, penalty),
    )


def detect_pii(
    docs: DataFrame,
    labelers: Sequence[Labeler] = LABELERS,
    model: SpanModel | None = None,
    threshold: float = 0.6,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with spans sorted by start and then by kind.

    ``BASE_KINDS`` spans have passed an exact check and are always kept. ``EXTENDED_KINDS`` spans are kept if their
    predicted probability is at least ``threshold``. Without a ``model`` for these labelers, one is fitted to ``docs``.
    Each input row yields one output row, even if duplicated or missing an id. Null text has no spans, and other columns
    are ignored. Runtime is linear in text length, and no text is shuffled.
    """
    labelled = label_candidates(docs, labelers)
    if model is None:
        labelled = materialize(labelled)
        model = fit_span_model(labelled)

    @arrow_udf("array<double>")
    def span_probabilities(features: pa.Array) -> pa.Array:
        margins = (
            Indicators.from_lists(features.values).times(model.weights)
            + model.intercept
        )
        return pa.ListArray.from_arrays(features.offsets, sigmoid(margins))

    def keep_if_accepted(span: Column, probability: Column) -> Column:
        return when(span.kind.isin(*BASE_KINDS) | (probability >= threshold), span)

    accepted = array_compact(
        zip_with(
            "candidates", span_probabilities("candidates.features"), keep_if_accepted
        )
    )
    return labelled.select(
        "doc_id", spans.sort_spans(accepted, BASE_KINDS + EXTENDED_KINDS).alias("spans")
    )


def _extract_features(span: Candidate, votes: Sequence[int]) -> list[int]:
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", span.value))
    kind_features = [
        f"shape {shape}",
        f"balance {sum(votes)}",
        *(f"word {word}" for word in span.words[:1] + span.words[-1:]),
        *(f"before {word}" for word in span.before),
        *(f"after {word}" for word in span.after),
    ]
    feature_names = [span.kind, *(f"{span.kind} {name}" for name in kind_features)]
    feature_names += [
        f"labeler {index} {vote}" for index, vote in enumerate(votes) if vote
    ]
    return sorted(
        {zlib.crc32(name.encode()) % _FEATURE_SLOTS for name in feature_names}
    )
