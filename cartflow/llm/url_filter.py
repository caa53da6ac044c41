"""Rule-based URL filtering, with the likelihood ratio of two character language models as a fallback.

One Markov model is trained on accepted URLs and one on rejected URLs. Each predicts a character from all its contexts
up to a fixed length, interpolated with Witten-Bell smoothing, so the effective order adapts to the available data. A
URL's *ratio* is the difference between its two per-character log-likelihoods, which Platt scaling on held-out URLs
converts to a probability. The counts cover every training URL and stay in a distributed table with no size limit.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    lit,
    log,
    map_from_entries,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    substring,
    try_divide,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from cartflow.llm import corpus
from cartflow.llm.linear import fit_platt_scaling
from cartflow.runtime import materialize

# Sentinels for the start and end of a URL, and the base probability of an unseen character.
START, END = "\x02", "\x03"
UNSEEN_PROBABILITY = 1 / 256

# Default maximum context length, and the fraction of labeled URLs held out for calibration.
ORDER, CALIBRATION_SHARE = 4, 0.2

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_CLASSES = ("accepted", "rejected")


class UrlRule(NamedTuple):
    """A rule matching URLs on a lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Per-class next-character counts for each ``context`` of up to ``order`` characters, plus calibration terms."""

    contexts: DataFrame
    order: int
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, urls: DataFrame) -> DataFrame:
        """Return each distinct ``url`` (null as empty) with its ``ratio`` and calibrated ``accept_probability``."""
        return self.ratios(urls).withColumn(
            "accept_probability", self.accept_probability()
        )

    def accept_probability(self) -> Column:
        """Convert the ``ratio`` column to the probability that the URL is accepted."""
        return 1 / (1 + exp(-self.slope * col("ratio") - self.intercept))

    def calibrated(self, held_out: DataFrame) -> "UrlModel":
        """Return a copy of the model calibrated on held-out URLs with ``ratio`` and ``accepted`` columns."""
        # Ratios are means of logarithms, so rounding to three decimals leaves only thousands of bins at any data size.
        histogram = (
            held_out.groupBy(F.round("ratio", 3).alias("ratio"))
            .agg(*_class_counts())
            .toArrow()
            .sort_by("ratio")
        )
        slope, intercept = fit_platt_scaling(
            *(column.to_numpy() for column in histogram.columns)
        )
        return replace(self, slope=slope, intercept=intercept)

    def ratios(self, urls: DataFrame) -> DataFrame:
        """Return each distinct ``url`` (null as empty) with its per-character log-likelihood ``ratio``."""
        distinct_urls = materialize(
            urls.select(corpus.null_to_empty("url").alias("url")).distinct()
        )
        # Use a digest as the join key to avoid copying the full URL into every exploded n-gram row.
        hashed_urls = distinct_urls.withColumn("digest", unhex(md5("url")))
        ngrams = hashed_urls.select(
            "digest", explode(_char_ngrams(self.order)).alias("gram")
        )
        ratios = (
            ngrams.join(
                corpus.prepare_lookup(
                    self._gram_ratios(ngrams.select("gram").distinct())
                ),
                "gram",
            )
            .groupBy("digest")
            .agg(avg("ratio").cast("double").alias("ratio"))
        )
        return hashed_urls.join(ratios, "digest").select("url", "ratio")

    def _gram_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Return the log-likelihood ratio of each n-gram's last character, as a decimal for order-independent sums."""

        def context_stats(label: str) -> Column:
            count = zeroifnull(
                try_element_at("followers", right("gram", lit(1)))[label]
            )
            return col(label).withField("count", count).alias(label)

        def log_prob(label: str) -> Column:
            def interpolate(backoff_prob: Column, stats: Column) -> Column:
                smoothed = try_divide(
                    stats["count"] + stats["kinds"] * backoff_prob,
                    stats["total"] + stats["kinds"],
                )
                return coalesce(smoothed, backoff_prob)

            return log(
                aggregate(col("levels")[label], lit(UNSEEN_PROBABILITY), interpolate)
            )

        level_stats = struct(F.length("context"), *map(context_stats, _CLASSES))
        return (
            ngrams.withColumn("context", explode(_ngram_contexts(self.order)))
            .join(self.contexts, "context", "left")
            .groupBy("gram")
            .agg(sort_array(collect_list(level_stats)).alias("levels"))
            .select(
                "gram",
                (log_prob("accepted") - log_prob("rejected"))
                .cast("decimal(12,8)")
                .alias("ratio"),
            )
        )


def fit_url_model(
    labeled_df: DataFrame,
    order: int = ORDER,
    calibration_share: float = CALIBRATION_SHARE,
) -> UrlModel:
    """Fit a model on rows with a ``url`` and an ``accepted`` label, dropping null labels and duplicates.

    A hash-based split holds out a fraction of the URLs for calibration. If none are held out, the raw ratio is used as
    the log-odds. If there are no labels, every URL scores 0.5.
    """
    train_df, calibration_df = _split_examples(labeled_df, calibration_share)
    model = _count_contexts(train_df, order)
    return model.calibrated(calibration_df.join(model.ratios(calibration_df), "url"))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add or replace ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (both null if no match).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to a ``?`` or ``#``. Both are empty if the ``url`` is null or has no ``://``. Block rules take precedence among
    rules of equal length. Rules are inlined into the query plan, so this suits hundreds of rules, not millions.
    """
    url = corpus.null_to_empty("url")
    host = col("host")
    path = col("path")
    rules_by_priority = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in rules_by_priority
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    url_parts = [regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)]
    parsed_pages = pages.withColumns(
        {"host": corpus.ascii_lower(url_parts[0]), "path": url_parts[1]}
    )
    return parsed_pages.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Allow or block each page using its matching rule (see ``apply_rules``), falling back to the model.

    If no ``model`` is given, one is trained on the pages that match a rule. Returns one row per input row, regardless
    of nulls or duplicates: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``ratio``, ``accept_probability``.
    A null URL is treated as empty, and other columns are ignored.
    """
    rule_results = apply_rules(
        pages.select("page_id", corpus.null_to_empty("url").alias("url")), rules
    )
    if model is None:
        model, ratios = _fit_and_score(
            rule_results.withColumn("accepted", col("verdict") == "allow")
        )
    else:
        ratios = corpus.prepare_lookup(model.ratios(rule_results))
    predicted_verdict = when(
        col("accept_probability") >= min_probability, "allow"
    ).otherwise("block")
    return (
        rule_results.join(ratios, "url")
        .withColumn("accept_probability", model.accept_probability())
        .withColumn("verdict", coalesce("verdict", predicted_verdict))
        .select(
            "page_id", "host", "path", "rule", "verdict", "ratio", "accept_probability"
        )
    )


def _fit_and_score(urls: DataFrame) -> tuple[UrlModel, DataFrame]:
    """Fit a model as in ``fit_url_model`` and compute ratios for all URLs, labeled or not. Calibration reuses them."""
    train_df, calibration_df = _split_examples(urls, CALIBRATION_SHARE)
    model = _count_contexts(train_df, ORDER)
    ratios = corpus.prepare_lookup(model.ratios(urls))
    return model.calibrated(calibration_df.join(ratios, "url")), ratios


def _split_examples(
    labeled_df: DataFrame, calibration_share: float
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the labeled URLs and split them into training and calibration sets."""
    examples = materialize(
        labeled_df.select(corpus.null_to_empty("url").alias("url"), "accepted")
        .dropna()
        .distinct()
    )
    is_held_out = pmod(xxhash64("url"), lit(1000)) < calibration_share * 1000
    return examples.filter(~is_held_out), examples.filter(is_held_out)


def _count_contexts(examples: DataFrame, order: int) -> UrlModel:
    """Build an uncalibrated model from the per-class next-character counts of each context."""

    def class_totals(label: str) -> Column:
        return struct(
            F.sum(label).alias("total"), count_if(col(label) > 0).alias("kinds")
        ).alias(label)

    next_char_counts = map_from_entries(
        collect_list(struct("follower", struct(*_CLASSES)))
    )
    contexts = (
        examples.select("accepted", explode(_char_ngrams(order)).alias("gram"))
        .groupBy("gram")
        .agg(*_class_counts())
        .withColumn("context", explode(_ngram_contexts(order)))
        .groupBy("context", right("gram", lit(1)).alias("follower"))
        .agg(*(F.sum(label).alias(label) for label in _CLASSES))
        .groupBy("context")
        .agg(next_char_counts.alias("followers"), *map(class_totals, _CLASSES))
    )
    return UrlModel(corpus.prepare_lookup(contexts), order)


def _class_counts() -> list[Column]:
    return [
        count_if("accepted").alias("accepted"),
        count_if(~col("accepted")).alias("rejected"),
    ]


def _char_ngrams(order: int) -> Column:
    """Return the character n-grams of length ``order + 1`` from ``url``, padded with start and end sentinels."""
    padded_url = concat(lit(START * order), "url", lit(END))
    return regexp_extract_all(padded_url, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _ngram_contexts(order: int) -> Column:
    """Return the contexts of length 0 to ``order`` that precede the last character of ``gram``."""
    return array(
        *(substring("gram", order + 1 - length, length) for length in range(order + 1))
    )
