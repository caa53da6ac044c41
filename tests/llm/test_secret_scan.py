"""Tests for secret scanning and its per-blob cache. All credentials are fake."""

import random
import re
from hashlib import sha256

import pytest

from cartflow.llm import spans
from cartflow.llm.queries import secret_findings
from cartflow.llm.secret_scan import BASE_RULES, ScanCache, Rule
from tests.llm.texts import (
    make_documents_df,
    make_df_from_tuples,
    load_sample_texts,
    span_text,
    add_conflicting_columns,
)
from tests.support import collect_multiset, collect_records, sample_dir, values

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def brute_force_secret_spans(text):
    secret_spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    secret_spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    secret_spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(secret_spans, key=lambda span: span[1])


def test_findings_match_brute_force_on_sample_data(spark):
    expected = {
        doc_id: brute_force_secret_spans(text)
        for doc_id, text in load_sample_texts(spark).items()
    }
    findings = collect_records(secret_findings(spark, sample_dir("sf0.01")))
    assert len(findings) == len(expected) and any(expected.values())
    for row in findings:
        base_spans = expected[row["doc_id"]]
        assert row["base_sha256"] == sha256(span_text(base_spans).encode()).hexdigest()
        assert all(
            row[f"n_{rule.kind}"] == sum(span[0] == rule.kind for span in base_spans)
            for rule in BASE_RULES
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_scan_matches_brute_force_on_edge_cases_and_random_text(spark, tmp_path):
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "=",
        " : ",
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "ABCDEFG1",
        "0123456789ab",
    ]
    rows = [
        (seed, "".join(random.Random(seed).choices(fragments, k=80)))
        for seed in range(300)
    ]
    rows += [
        (300, None),
        (301, ""),
        (None, "token=token : abcdefgh"),
        (302, f"😀{'f' * 24} " * 30_000),
        rows[0],
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "blob", "path", "spans", "rules"
    )
    findings_df = ScanCache(spark, str(tmp_path)).scan(docs_df, rules=BASE_RULES)
    expected = [
        (doc_id, span_text(brute_force_secret_spans(text or "")))
        for doc_id, text in rows
    ]
    assert sorted(
        values(findings_df, "path.doc_id", spans.format_spans(findings_df.spans)),
        key=str,
    ) == sorted(expected, key=str)


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, tmp_path):
    pin_rule = Rule("pin", "PIN[0-9]+")
    key_rule = Rule("key", "KEY[a-z]+")
    stricter_key_rule = Rule("key", "KEY[a-z]+", min_length=6)
    history = [
        ("a.txt", 1, "PIN12 KEYab"),
        ("a.txt", 2, "nothing"),
        ("copy.txt", 2, "PIN12 KEYab"),
    ]

    def scan(file_versions, rules):
        cache = ScanCache(spark, str(tmp_path))
        findings_df = cache.scan(
            make_df_from_tuples(
                spark, file_versions, "file string, commit int, text string"
            ),
            ["file", "commit"],
            rules,
        )
        scanned_pair_count = sum(map(len, values(cache.entries(), "rules")))
        return scanned_pair_count, collect_multiset(
            findings_df, spans.format_spans(findings_df.spans)
        )

    assert scan(history, [pin_rule, key_rule]) == (4, {"pin:0:5,key:6:11": 2, "": 1})
    history += [("a.txt", 3, "PIN12 KEYab"), ("b.txt", 3, "KEYabc")]
    assert scan(history, [pin_rule, key_rule]) == (
        6,
        {"pin:0:5,key:6:11": 3, "": 1, "key:0:6": 1},
    )
    assert scan(history, [pin_rule, stricter_key_rule]) == (
        9,
        {"pin:0:5": 3, "": 1, "key:0:6": 1},
    )


def test_default_rules_detect_additional_secret_types(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP==\n-----END RSA PRIVATE KEY-----",
        "web_token": "eyJmadeupmadeup.eyJmadeupmadeup.sig",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-made-up-for-tests",
        "url_login": "://user:madeup@",
    }
    docs_df = make_documents_df(
        spark, [(1, f"see {secret}, thanks") for secret in secrets.values()]
    )
    findings_df = ScanCache(spark, str(tmp_path)).scan(docs_df)
    assert set(values(findings_df, spans.format_spans(findings_df.spans))) == {
        f"{kind}:4:{4 + len(secret)}" for kind, secret in secrets.items()
    }
