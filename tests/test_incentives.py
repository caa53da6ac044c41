"""Tests for streaming risk scores, one-time incentive offers and their backtest."""

import random
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr
from cartflow.operators.features import live_features
from cartflow.operators.queries import valid_events
from cartflow.operators.sessions import roll_up_sessions, build_session_snapshots
from cartflow.sources import tables
from cartflow.streaming import risk
from tests.support import (
    timestamp_at,
    collect_multiset,
    make_clean_events_df,
    make_event,
    make_df,
    collect_records,
    collect_states_per_arrival,
    values,
)

RISING_RISK_ARRIVALS = [
    [
        make_event("cart", user_id=1, price=80),
        make_event("cart", user_id=2),
        make_event("cart", user_id=3),
        make_event("view", user_id=4),
    ],
    [
        make_event("remove_from_cart", 10, user_id=1),
        make_event("purchase", 10, user_id=3),
    ],
    [make_event("remove_from_cart", 20, user_id=user_id) for user_id in (1, 2, 3, 4)],
]


class RemovalCountStubModel(Transformer):
    """Stub model whose risk score starts at 0.25 and increases by 0.25 per cart removal."""

    def _transform(self, features_df):
        risk_score = (col("remove_count") + 1) / 4
        return features_df.withColumn(
            "probability", array_to_vector(array(1 - risk_score, risk_score))
        )


class MultiFeatureStubModel(Transformer):
    """Stub model whose risk score increases with removals, distinct products and max price, and decreases with views."""

    def _transform(self, features_df):
        risk_score = (
            expr(
                "2 * (remove_count - view_count) + distinct_products + max_event_price / 100 + 2"
            )
            / 10
        )
        return features_df.withColumn(
            "probability", array_to_vector(array(1 - risk_score, risk_score))
        )


def test_offer_is_issued_once_when_risk_first_reaches_threshold(warehouse):
    states = collect_states_per_arrival(
        warehouse,
        partial(risk.offer_incentives, model=RemovalCountStubModel(), threshold=0.5),
        RISING_RISK_ARRIVALS,
        lambda: sorted(
            values(
                warehouse.read(tables.INCENTIVE_OFFERS),
                "user_id",
                "triggered_at",
                "incentive",
            )
        ),
    )
    assert states == [
        [],
        [(1, timestamp_at(10), "coupon")],
        [(1, timestamp_at(10), "coupon"), (2, timestamp_at(20), "reminder")],
    ]


def test_risk_spike_within_one_batch_triggers_offer(warehouse):
    event_types = ("cart", "remove_from_cart", "view", "view", "purchase")
    states = collect_states_per_arrival(
        warehouse,
        partial(risk.offer_incentives, model=MultiFeatureStubModel(), threshold=0.5),
        [
            [
                make_event(event_type, second)
                for second, event_type in enumerate(event_types)
            ]
        ],
        lambda: values(
            warehouse.read(tables.INCENTIVE_OFFERS),
            "triggered_at",
            "event_count",
            "already_bought",
        ),
    )
    assert states == [[(timestamp_at(1), 2, True)]]


def test_sessions_exceeding_max_idle_get_no_offer(warehouse):
    current_time = f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S} UTC"
    states = collect_states_per_arrival(
        warehouse,
        partial(
            risk.offer_incentives,
            model=RemovalCountStubModel(),
            threshold=0.0,
            max_idle=timedelta(minutes=30),
        ),
        [
            [
                make_event("cart", user_id=1),
                make_event("cart", user_id=2, event_time=current_time),
            ]
        ],
        lambda: values(warehouse.read(tables.INCENTIVE_OFFERS), "user_id"),
    )
    assert states == [[2]]


def test_live_features_stop_before_purchase_but_label_reflects_it(spark):
    events_df = make_clean_events_df(spark, *sum(RISING_RISK_ARRIVALS, []))
    assert sorted(
        values(
            live_features(events_df), "user_id", "duration_seconds", "label_abandonment"
        )
    ) == [
        (1, 0, 1),
        (1, 10, 1),
        (1, 20, 1),
        (2, 0, 1),
        (2, 20, 1),
        (3, 0, 0),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_session_snapshots_match_point_in_time_rollups(spark, awkward_dir):
    events_df = valid_events(spark, awkward_dir)
    rows = collect_records(events_df)
    point_in_time_rows = [
        row | {"moment": snapshot_ts}
        for session_id, snapshot_ts in {
            (row["session_id"], row["event_ts"]) for row in rows
        }
        for row in rows
        if row["session_id"] == session_id and row["event_ts"] <= snapshot_ts
    ]
    point_in_time_df = make_df(
        spark, point_in_time_rows, f"{tables.CLEAN_EVENTS.schema}, moment timestamp"
    )
    assert collect_multiset(build_session_snapshots(events_df)) == collect_multiset(
        roll_up_sessions(point_in_time_df, "moment").drop("moment")
    )
