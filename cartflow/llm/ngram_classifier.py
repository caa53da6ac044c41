"""Linear text classifiers on n-gram indicators scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (ACL 2012). N-grams are hashed into a fixed number of slots. Spark
computes each slot's document frequency per class and selects the most discriminative slots. The solver receives only
the indicators of those slots, for a bounded sample of the labelled texts.

Long texts contain many weak features by chance. For labels that depend on local content, a model can therefore also
score a text's overlapping *passages* and cap the text's score at the highest passage score.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    log,
    size,
    zeroifnull,
)

from cartflow.llm import corpus
from cartflow.llm.hashing import distinct
from cartflow.llm.linear import Indicators, sigmoid
from cartflow.runtime import materialize, materialize_and_aggregate

SLOT_BITS, _FEATURE_BITS = 22, 15

# Default limits on the training sample: the number of labelled texts and the total indicators (two bytes each).
MAX_ROWS, MAX_INDICATORS = 50_000, 30_000_000

# Minimum G statistic for a feature to be selected (p = 0.001).
_SIGNIFICANCE_THRESHOLD = 10.8
_TEXTS_PER_TASK = 8192

# Maps a text to its 64-bit n-gram hashes, in any number of arrays. Passage scoring requires them in text order.
Featurizer = Callable[[str], Iterable[np.ndarray]]


class FeatureOccurrences(NamedTuple):
    """Feature matches in a text: their n-gram positions (``places``) and feature indices (``features``)."""

    places: np.ndarray
    features: np.ndarray


class TrainingConfig(NamedTuple):
    """Training settings: the featurizer, a solver from ``linear.py``, and feature selection limits (at most 32,767)."""

    featurize: Featurizer
    solve: Callable[[Indicators, np.ndarray, np.ndarray], tuple[np.ndarray, float]]
    max_features: int
    min_ratio: float = -math.inf


class NgramClassifier(NamedTuple):
    """A trained model. Each of its ``slots`` adds its weight to a text's margin if any n-gram hashes to it.

    If ``passage_ngrams`` is set, passages are sliding windows of that many n-grams with 50% overlap.
    """

    featurize: Featurizer
    slots: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float
    passage_ngrams: int | None = None

    def score(self, text: Column | str) -> Column:
        """Score text from 0 to 1, higher if label 1 is more likely. Null or empty text uses only the intercept."""

        @arrow_udf("double")
        def ngram_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extract = _make_feature_extractor(self.featurize, self.slots)
            for texts in batches:
                yield pa.array(
                    sigmoid(
                        np.array(
                            [self._margin(extract(text.as_py())) for text in texts],
                            float,
                        )
                    )
                )

        return ngram_score(corpus.to_valid_utf8(text))

    def _margin(self, occurrences: Iterable[FeatureOccurrences]) -> float:
        if not self.passage_ngrams:
            return (
                self.intercept
                + self.weights.take(_collect_text_features(occurrences)).sum()
            )
        passages, features = _collect_passage_features(
            occurrences, stride=math.ceil(self.passage_ngrams / 2)
        )
        max_passage_score = np.bincount(passages, self.weights.take(features)).max(
            initial=0
        )
        return self.intercept + min(
            self.weights.take(distinct([features], np.int64)).sum(), max_passage_score
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    max_rows: int,
    max_indicators: int,
) -> NgramClassifier:
    """Train on the full texts of at most ``max_rows`` rows of ``labels``, which has ``doc_id`` and ``label`` columns.

    The solver gets a subsample with about ``max_indicators`` features in total. Both samples are hash-based. Labels
    other than 0 and 1, null ids and ids with conflicting labels are dropped, and texts are deduplicated. With no
    labels every text scores 0.5, and with only one class every text is assigned that class.
    """
    examples = materialize(_sample_examples(docs, labels, max_rows))
    slots, ratios = _select_features(examples, config)

    @arrow_udf("array<smallint>")
    def ngram_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extract = _make_feature_extractor(config.featurize, slots)
        for texts in batches:
            yield pa.array(
                [_collect_text_features(extract(text.as_py())) for text in texts],
                pa.list_(pa.int16()),
            )

    featurized = examples.select(
        "lottery", "label", ngram_features("text").alias("features")
    )
    featurized, n_indicators = materialize_and_aggregate(
        featurized, zeroifnull(F.sum(size("features") + 1))
    )
    sample = featurized.filter(
        col("lottery") * n_indicators <= max_indicators
    ).toArrow()
    sample = sample.sort_by([("lottery", "ascending"), ("label", "ascending")])
    weights, intercept = config.solve(
        Indicators.from_lists(sample["features"]), ratios, sample["label"].to_numpy()
    )
    return NgramClassifier(config.featurize, slots, ratios, weights, intercept)


def _sample_examples(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    valid_labels = (
        labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    return (
        docs.select("doc_id", "text")
        .join(
            broadcast(corpus.sample_by_hash(valid_labels, "doc_id", max_rows)), "doc_id"
        )
        .select(corpus.to_valid_utf8("text").alias("text"), col("label").cast("int"))
        .distinct()
        .withColumn("lottery", corpus.uniform_hash("text"))
        .coalesce(math.ceil(max_rows / _TEXTS_PER_TASK))
    )


def _select_features(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative slots by G-test, along with their log-count ratios."""
    negatives, positives = examples.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    if not (negatives and positives):
        return np.empty(0, np.int32), np.empty(0)
    priors = {
        "negative": negatives / (negatives + positives),
        "positive": positives / (negatives + positives),
    }
    doc_freq = col("negative") + col("positive")

    # Smooth with one pseudo-count, split by the class priors so that it favours neither class.
    log_rates = {
        name: log((col(name) + prior) / prior) for name, prior in priors.items()
    }
    g_terms = [
        zeroifnull(col(name) * log(col(name) / (doc_freq * prior)))
        for name, prior in priors.items()
    ]
    selected = (
        examples.mapInArrow(
            partial(_count_slots, config.featurize),
            "slot int, negative int, positive int",
        )
        .groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in priors))
        .withColumns(
            {
                "ratio": log_rates["positive"] - log_rates["negative"],
                "evidence": 2 * sum(g_terms),
            }
        )
        .filter(
            (col("evidence") >= _SIGNIFICANCE_THRESHOLD)
            & (col("ratio") >= config.min_ratio)
        )
        .orderBy(desc("evidence"), "slot")
        .limit(config.max_features)
        .toArrow()
    )
    return selected["slot"].to_numpy(), selected["ratio"].to_numpy()


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - SLOT_BITS)).view(np.int64)


def _count_slots(
    featurize: Featurizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each slot's per-class document frequency within a partition."""
    counts = np.zeros((2, 2**SLOT_BITS), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            text_slots = np.empty(0, np.int32)
            for hashes in featurize(text.as_py()):
                text_slots = distinct(
                    [text_slots, _hashes_to_slots(hashes).astype(np.int32)], np.int32
                )
            counts[label][text_slots] += 1
    slots = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield from pa.table(
        {"slot": slots, "negative": counts[0][slots], "positive": counts[1][slots]}
    ).to_batches(2**16)


def _make_feature_extractor(
    featurize: Featurizer, slots: np.ndarray
) -> Callable[[str], Iterator[FeatureOccurrences]]:
    """Return a function that extracts a text's features chunk by chunk. Each feature is an index into ``slots``."""
    slot_to_feature = np.full(2**SLOT_BITS, -1, np.int16)
    slot_to_feature[slots] = np.arange(len(slots))

    def extract(text: str) -> Iterator[FeatureOccurrences]:
        offset = 0
        for hashes in featurize(text):
            features = slot_to_feature.take(_hashes_to_slots(hashes))
            positions = np.flatnonzero(features >= 0)
            yield FeatureOccurrences(offset + positions, features.take(positions))
            offset += len(hashes)

    return extract


def _collect_text_features(occurrences: Iterable[FeatureOccurrences]) -> np.ndarray:
    return distinct((chunk.features for chunk in occurrences), np.int16)


def _collect_passage_features(
    occurrences: Iterable[FeatureOccurrences], stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (passage, feature) pairs as two parallel arrays. A passage spans ``2 * stride`` n-grams."""
    keys = (
        distinct([chunk.places // stride << _FEATURE_BITS | chunk.features], np.int64)
        for chunk in occurrences
    )
    stride_keys = np.concatenate([np.empty(0, np.int64), *keys])
    return np.divmod(
        distinct([stride_keys, stride_keys + 2**_FEATURE_BITS], np.int64),
        2**_FEATURE_BITS,
    )
