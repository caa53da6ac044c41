"""Tests for URL filter rules and the language-model log-likelihood ratio. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import pytest

from cartflow.llm import url_filter
from cartflow.llm.queries import URL_RULES
from cartflow.llm.url_filter import END, START, UNSEEN_PROBABILITY, UrlRule
from tests.llm.texts import VOCABULARY, make_df_from_tuples, add_conflicting_columns
from tests.support import collect_records, values

PAGE_SCHEMA = "page_id bigint, url string"


def ngram_transitions(url, order):
    padded_url = START * order + url + END
    return [
        (padded_url[start : start + order], padded_url[start + order])
        for start in range(len(url) + 1)
    ]


def mean_log_probability(training_urls, url, order):
    transition_counts = defaultdict(Counter)
    for context, character in (
        transition
        for training_url in training_urls
        for transition in ngram_transitions(training_url, order)
    ):
        for offset in range(order + 1):
            transition_counts[context[offset:]][character] += 1
    log_likelihood = 0.0
    for context, character in ngram_transitions(url, order):
        probability = UNSEEN_PROBABILITY
        for counts in filter(
            None,
            (transition_counts[context[offset:]] for offset in range(order, -1, -1)),
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.com/en/a?b=/c#d": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/es/://a.com/": ("net", "/es/://a.com/", "net/es/", "block"),
        "http://É.NET/fr/😀\n": ("É.net", "/fr/😀\n", "net/fr/", "block"),
        "http://a.com/"
        + "x" * 200_000: ("a.com", "/" + "x" * 200_000, "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    urls = dict(enumerate(cases)) | {None: ""}
    pages_df = add_conflicting_columns(
        make_df_from_tuples(spark, [*urls.items(), (0, urls[0])], PAGE_SCHEMA),
        "host",
        "verdict",
        "ratio",
        "gram",
    )
    classified_rows = collect_records(url_filter.classify_urls(pages_df, URL_RULES))
    assert Counter(row["page_id"] for row in classified_rows) == Counter([*urls, 0])
    for row in classified_rows:
        model_verdict = "allow" if row["accept_probability"] >= 0.5 else "block"
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            *cases[urls[row["page_id"]]],
            model_verdict,
        )[:4]


@pytest.mark.usefixtures("like_a_cluster")
def test_log_likelihood_ratios_match_brute_force(spark):
    accepted_urls = ["a.org/docs", "b.org/docs/é", "a.org/😀"]
    rejected_urls = ["win.biz/$$$", "a.biz/win"]
    labelled_rows = [
        (url, url in accepted_urls)
        for url in accepted_urls + rejected_urls + accepted_urls
    ] + [("ignored", None)]
    model = url_filter.fit_url_model(
        make_df_from_tuples(spark, labelled_rows, "url string, accepted boolean"),
        3,
        calibration_share=0,
    )
    urls = [*accepted_urls, *rejected_urls, "", "c.org/😀/win", "???"]
    ratios = dict(
        values(
            model.score(make_df_from_tuples(spark, zip(urls), "url string")),
            "url",
            "ratio",
        )
    )
    expected = {
        url: mean_log_probability(accepted_urls, url, 3)
        - mean_log_probability(rejected_urls, url, 3)
        for url in urls
    }
    assert ratios == pytest.approx(expected, abs=1e-7)


def test_model_generalizes_to_hosts_without_rules(spark):
    def make_url(page_id, tld):
        word = VOCABULARY[page_id]
        return f"https://{word}.{tld}/" + (
            f"casino-bonus?win={page_id}" if page_id % 2 else f"wiki/{word}"
        )

    matched_rows = [
        (page_id, make_url(page_id, "biz" if page_id % 2 else "edu"))
        for page_id in range(400)
    ]
    pages_df = make_df_from_tuples(
        spark,
        matched_rows
        + [(page_id, make_url(page_id, "io")) for page_id in range(400, 500)],
        PAGE_SCHEMA,
    )
    unmatched_df = url_filter.classify_urls(
        pages_df, [UrlRule("allow", "edu"), UrlRule("block", "biz")]
    ).where("rule IS NULL")
    verdicts = dict(values(unmatched_df, "page_id", "verdict"))
    assert verdicts == {
        page_id: "block" if page_id % 2 else "allow" for page_id in range(400, 500)
    }


def test_model_calibrates_to_base_rate_when_labels_are_independent_of_urls(spark):
    labelled_rows = [
        (f"https://{word}.org/", i % 5 > 0) for i, word in enumerate(VOCABULARY[:1500])
    ]
    model = url_filter.fit_url_model(
        make_df_from_tuples(spark, labelled_rows, "url string, accepted boolean")
    )
    holdout_df = make_df_from_tuples(
        spark, [(f"https://{word}.org/",) for word in VOCABULARY[1500:]], "url string"
    )
    assert model.score(
        holdout_df
    ).toPandas().accept_probability.median() == pytest.approx(0.8, abs=0.07)


def test_pretrained_model_matches_model_fitted_during_classification(spark):
    urls = [
        f"https://{word}.{('edu', 'biz', 'io')[i % 3]}/"
        for i, word in enumerate(VOCABULARY[:150])
    ]
    pages_df = make_df_from_tuples(spark, enumerate(urls), PAGE_SCHEMA)
    rules = [UrlRule("allow", "edu"), UrlRule("block", "biz")]
    labelled_df = url_filter.apply_rules(pages_df, rules).selectExpr(
        "url", "verdict = 'allow' AS accepted"
    )
    pretrained_result_df = url_filter.classify_urls(
        pages_df, rules, url_filter.fit_url_model(labelled_df)
    )
    assert sorted(values(pretrained_result_df)) == sorted(
        values(url_filter.classify_urls(pages_df, rules))
    )
