"""Tests for curriculum source targets, document positions and training order."""

from collections import Counter
from itertools import cycle

import pytest

from cartflow.llm import mixing
from cartflow.llm.corpus import DOCUMENTS, materialize_parquet
from cartflow.llm.queries import source_mix, plan_standard_curriculum
from tests.llm.texts import make_df_from_tuples, add_conflicting_columns
from tests.support import collect_records, sample_dir, values

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def compute_capped_targets(sizes):
    """Allocate a 150% budget by cyclic weights 5, 2, 1, capping each source at 2x and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_sample_mix_is_within_half_a_document_of_each_target(spark):
    docs = DOCUMENTS.read(spark, sample_dir("sf0.01")).toPandas()
    mix = source_mix(spark, sample_dir("sf0.01")).toPandas().merge(docs, on="doc_id")
    assert (
        len(mix) == len(docs)
        and (mix["size"] == [len(text.encode().split()) for text in mix.text]).all()
    )
    assert (
        mix.first_position.dropna().is_monotonic_increasing
        and (mix.taken <= 2 * mix["size"]).all()
    )
    targets = compute_capped_targets(mix.groupby("source")["size"].sum().to_dict())
    for source, rows in mix.groupby("source"):
        assert list(rows.target) == pytest.approx(
            [targets[source]] * len(rows), rel=1e-12
        )
        assert abs(rows.taken.sum() - targets[source]) <= rows["size"].max() / 2
        assert set(rows.source_size) == {rows["size"].sum()}


@pytest.mark.usefixtures("like_a_cluster")
def test_cumulative_word_counts_match_schedule_integral(spark):
    sources = ["rising", "flat", "late", "unlisted"]
    docs = make_df_from_tuples(
        spark,
        [(doc_id, "w", sources[doc_id % 4]) for doc_id in range(1600)],
        SOURCE_DOCUMENT_SCHEMA,
    )
    weights = [
        ("rising", [0.0, 2.0]),
        ("flat", [1.0]),
        ("late", [None, -1.0, 4.0]),
        ("absent", [9.0]),
    ]
    schedules = make_df_from_tuples(
        spark, weights, "source string, weights array<double>"
    )
    plan = collect_records(mixing.plan_curriculum(docs, schedules, budget=0.9375))
    integrals = {
        "rising": lambda t: t * t,
        "flat": lambda t: t,
        "late": lambda t: max(2 * t - 1, 0) ** 2,
    }
    for progress in (0.1, 0.5, 0.75, 1.0):
        word_counts = Counter(
            row["source"]
            for row in plan
            for position in row["positions"]
            if position <= progress
        )
        assert word_counts == +Counter(
            {
                source: round(500 * integral(progress))
                for source, integral in integrals.items()
            }
        )

    repartitioned_plan = collect_records(
        mixing.plan_curriculum(docs.repartition(3), schedules, budget=0.9375)
    )
    assert sorted(repartitioned_plan, key=str) == sorted(plan, key=str)


@pytest.mark.usefixtures("like_a_cluster")
def test_plans_edge_case_rows_and_preserves_order_in_parquet(spark, tmp_path):
    rows = [
        (1, "w " * 100_000, "a"),
        (2, None, "a"),
        (3, " ", "empty"),
        (4, "x y", None),
        (None, "z", None),
    ]
    rows += [(5, "same row", "Z"), (5, "same row", "Z"), (6, "w " * 50_000, "é")]
    docs = add_conflicting_columns(
        make_df_from_tuples(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        "size",
        "origin",
        "position",
        "document",
        "row_key",
    )
    plan = plan_standard_curriculum(docs)
    targets = compute_capped_targets(
        {"Z": 4, "a": 100_000, "empty": 0, "é": 50_000, None: 3}
    )
    plan_rows = values(plan, "doc_id", "taken", "source", "target")
    assert dict(row[2:] for row in plan_rows) == pytest.approx(targets)
    assert Counter(row[:2] for row in plan_rows) == Counter(
        [(1, 100_000), (2, 0), (3, 0), (4, 4), (None, 2), (5, 4), (5, 4), (6, 100_000)]
    )

    materialized = materialize_parquet(
        mixing.apply_curriculum(docs, plan), str(tmp_path / "mix")
    )
    assert materialized.columns == docs.columns
    sequence, positions, ids = zip(
        *sorted(
            values(mixing.with_sequence(materialized), "sequence", "position", "doc_id")
        )
    )
    assert sequence == tuple(range(11)) and list(positions) == sorted(positions)
    assert Counter(ids) == {1: 1, 4: 2, None: 2, 5: 4, 6: 2}
    assert set(values(mixing.with_sequence(docs), "sequence")) == {None}
