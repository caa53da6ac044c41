"""Tests for exact deduplication with the persistent digest index."""

from collections import Counter
from hashlib import sha256

from cartflow.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.llm.texts import make_documents_df, add_conflicting_columns
from tests.support import collect_multiset, values

LONG_TEXT = "word " * 400_000


def test_each_edge_case_row_gets_dedup_decision(spark, tmp_path):
    rows = [
        (1, "Ünï Code"),
        (2, "Ünï code"),
        (3, "ünï code"),
        (4, None),
        (5, ""),
        (None, ""),
        (None, "alone"),
    ]
    rows += [(6, "twice"), (6, "twice"), (7, LONG_TEXT + "a"), (8, LONG_TEXT + "b")]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows), "digest", "kept", "row_key", "copies"
    )
    index = DigestIndex(spark, str(tmp_path / "the corpus's index"))
    decisions = index.add(docs, "first")
    assert collect_multiset(
        decisions, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 1, True),
            (4, 5, 3, False),
            (5, 5, 3, True),
            (None, 5, 3, False),
        ]
        + [
            (None, None, 1, True),
            (6, 6, 2, True),
            (6, 6, 2, True),
            (7, 7, 1, True),
            (8, 8, 1, True),
        ]
    )
    assert values(decisions.filter("doc_id = 1"), "text_sha256") == [
        sha256("Ünï code".encode()).hexdigest()
    ]

    deduplicated = drop_exact_duplicates(docs, index, "first")
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id", "kept") == Counter(
        (doc_id, "decoy") for doc_id in (2, 3, 5, None, 6, 7, 8)
    )


def test_incremental_dedup_uses_persisted_index_and_is_idempotent(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.add(make_documents_df(spark, [(1, "old"), (2, "also old")]), "monday")
    spark.sql(f"DROP TABLE {index.table}")

    reopened = DigestIndex(spark, str(tmp_path), buckets=5)
    for _ in range(2):
        decisions = reopened.add(
            make_documents_df(spark, [(9, "OLD"), (2, "also old"), (3, "new")]),
            "tuesday",
        )
        assert sorted(values(decisions, "doc_id", "keep_id", "kept")) == [
            (2, 2, False),
            (3, 3, True),
            (9, 1, False),
        ]
    assert reopened.buckets == 3
    assert collect_multiset(reopened.entries(), "batch") == {"monday": 2, "tuesday": 1}


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
