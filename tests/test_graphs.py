"""Tests comparing connected components and the purchase Markov chain with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, takewhile

import pytest

from cartflow.functions.events import EVENT_TYPES
from cartflow.operators.components import connected_components
from cartflow.operators.journeys import compute_purchase_probabilities
from cartflow.operators.queries import compute_purchase_probability, valid_events
from tests.support import (
    make_clean_events_df,
    make_event,
    make_df,
    collect_records,
    values,
)


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(7).sample(range(-100, 400), 500)
    edges = [
        *pairwise(path_nodes),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (1000, 2000),
        (5000, 5000),
    ]
    edges_df = make_df(
        spark, [{"a": src, "b": dst} for src, dst in edges], "a bigint, b bigint"
    )
    expected = dict.fromkeys(path_nodes, -100) | dict.fromkeys(
        [*range(1000, 1300), 2000], 1000
    )
    assert sorted(values(connected_components(edges_df, "a", "b"))) == sorted(
        expected.items()
    )


def reference_markov_chain(events_df):
    """Count each state's transitions across sessions and compute its purchase probability by fixed-point iteration."""
    steps_by_session = defaultdict(list)
    transition_counts = defaultdict(Counter)
    for row in collect_records(events_df):
        funnel_stage = EVENT_TYPES.index(row["event_type"])
        step = (
            row["event_ts"],
            funnel_stage,
            row["product_id"],
            row["category_level_1"],
            row["event_type"],
        )
        steps_by_session[row["session_id"]].append(step)
    for steps in steps_by_session.values():
        path = [
            step[-2:]
            for step in takewhile(lambda step: step[-1] != "purchase", sorted(steps))
        ]
        for state, next_state in pairwise(
            [*path, "bought" if len(path) < len(steps) else "left"]
        ):
            transition_counts[state][next_state] += 1

    probabilities = defaultdict(float, bought=1.0)
    for _ in range(2000):
        for state, counts in transition_counts.items():
            probabilities[state] = (
                sum(
                    count * probabilities[next_state]
                    for next_state, count in counts.items()
                )
                / counts.total()
            )
    return sorted(
        (
            *state,
            transition_counts[state].total(),
            pytest.approx(probabilities[state], abs=1e-10),
        )
        for state in transition_counts
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_purchase_probabilities_match_brute_force(spark, awkward_dir):
    expected = reference_markov_chain(valid_events(spark, awkward_dir))
    assert sorted(values(compute_purchase_probability(spark, awkward_dir))) == expected


def test_cycles_converge_and_probability_is_zero_when_purchase_is_unreachable(spark):
    events_df = make_clean_events_df(
        spark,
        *(
            make_event(event_type, second)
            for second, event_type in enumerate(
                ["view", "cart", "view", "cart", "purchase", "cart"]
            )
        ),
        *(make_event("view", user_id=user_id) for user_id in range(10, 210)),
        *(make_event("cart", user_id=user_id) for user_id in range(210, 250)),
        *(
            make_event("view", i % 5, user_id=2, category_code="robots")
            for i in range(300)
        ),
    )
    probabilities = sorted(values(compute_purchase_probabilities(events_df)))
    assert probabilities == reference_markov_chain(events_df)
    assert probabilities[0] == ("robots", "view", 300, 0.0)


def test_purchase_only_sessions_produce_no_states(spark):
    assert compute_purchase_probabilities(
        make_clean_events_df(spark, make_event("purchase"))
    ).isEmpty()
