"""Test edge cases that random data rarely covers, using small hand-computed examples."""

from datetime import date
from decimal import Decimal

import pytest

from cartflow.models import calibration, evaluation, profiles
from cartflow.operators import audits, carts, features, users
from cartflow.operators.sessions import roll_up_sessions, summarize_sessions
from cartflow.sources.datasets import LANDING_FILES, SCORED_SESSIONS
from cartflow.sources.tables import FEATURES, UNIQUE_EVENTS
from cartflow.streaming.repeats import keep_unique_events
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

DAY = 24 * 3600
WEEK = 7 * DAY

# Seconds from the base timestamp of the test events to the start of February.
FEBRUARY_OFFSET = 25 * DAY + 14 * 3600

LABELLED_SCORES = [
    (1, 0.9),
    (0, 0.9),
    (1, 0.8),
    (1, 0.6),
    (0, 0.5),
    (1, 0.5),
    (0, 0.2),
    (0, 0.0),
]


def make_scores_df(spark, scores_by_model):
    rows = [
        {"modelo": model, "label_abandonment": label, "probability": probability}
        for model, pairs in scores_by_model.items()
        for label, probability in pairs
    ]
    return make_df(spark, rows, SCORED_SESSIONS.schema)


def make_sessions_df(spark, *events):
    return summarize_sessions(make_clean_events_df(spark, *events))


def make_landing_files_df(spark, **arrival_offsets):
    rows = [
        {"source_file": name, "source_file_modification_time": timestamp_at(seconds)}
        for name, seconds in arrival_offsets.items()
    ]
    return make_df(spark, rows, LANDING_FILES.schema)


def test_session_rollup_computes_all_columns(spark):
    events = make_clean_events_df(
        spark,
        make_event(
            "view",
            0,
            product_id=3,
            category_code="apparel",
            category_id=None,
            brand=None,
        ),
        make_event("view", 0, product_id=2, category_code="toys", price="5"),
        make_event("cart", 0, product_id=2, category_code="home", price="100"),
        make_event("cart", 0, product_id=2, category_code="home", price="50"),
        make_event("remove_from_cart", 300, product_id=2, price="100"),
        make_event("purchase", 40 * 86_400, product_id=9, price="0.02"),
    )
    assert collect_records(roll_up_sessions(events).drop("session_id")) == [
        {
            "user_id": 1,
            "session_start": timestamp_at(0),
            "session_end": timestamp_at(40 * 86_400),
            "duration_seconds": 40 * 86_400,
            "event_count": 6,
            "view_count": 2,
            "cart_count": 2,
            "remove_count": 1,
            "purchase_count": 1,
            "distinct_products": 3,
            "distinct_categories": 1,
            "distinct_brands": 2,
            "avg_event_price": Decimal("45.836667"),
            "max_event_price": Decimal("100.00"),
            "cart_value_events": Decimal("150.00"),
            "purchase_value": Decimal("0.02"),
            "has_view": True,
            "has_cart": True,
            "has_purchase": True,
            "is_abandoned_cart": False,
            "first_category": "home",
            "first_price_range": "03_alto_50_99.99",
            "start_hour": 10,
            "is_weekend": True,
            "cohort_month": "2024-01",
        }
    ]


def test_cart_recovery_window_is_one_second_to_one_week_inclusive(spark):
    delays = (0, 1, WEEK, WEEK + 1)
    events = make_clean_events_df(
        spark,
        *(make_event("cart", user_id=delay) for delay in delays),
        *(
            make_event("purchase", delay, user_id=delay, user_session="next visit")
            for delay in delays
        ),
    )
    assert dict(values(carts.recovered_carts(events), "user_id", "recovered_at")) == {
        0: None,
        1: timestamp_at(1),
        WEEK: timestamp_at(WEEK),
        WEEK + 1: None,
    }


def test_model_selection_prefers_logistic_regression_on_tie(spark):
    scores = make_scores_df(
        spark,
        {
            "A Forest": LABELLED_SCORES * 7,
            "Logistic Regression": LABELLED_SCORES,
            "One Label": [(1, 1.0)],
        },
    )
    assert values(evaluation.select_best_model(evaluation.evaluate(scores))) == [
        ("Logistic Regression", 0.75)
    ]


def test_auc_does_not_overflow_on_trillions_of_scores(spark):
    scale = 10**12
    points = [
        {
            "positives": 3 * scale,
            "negatives": scale,
            "positives_above": 0,
            "negatives_above": 0,
        },
        {
            "positives": scale,
            "negatives": 3 * scale,
            "positives_above": 3 * scale,
            "negatives_above": scale,
        },
    ]
    curve = make_df(spark, points, ", ".join(f"{name} bigint" for name in points[0]))
    assert values(curve.agg(*evaluation.curve_areas())) == [(0.75, 0.71875)]


def test_product_outcomes_require_cart_and_prioritize_purchase_over_removal(spark):
    journeys = [
        ["purchase", "cart", "remove_from_cart"],
        ["remove_from_cart", "cart", "cart"],
        ["cart"],
        ["purchase"],
    ]
    rows = [
        make_event(event_type, time, user_id=user)
        for user, journey in enumerate(journeys)
        for time, event_type in enumerate(journey)
    ]
    events = make_clean_events_df(
        spark, *rows, make_event("purchase", user_id=2, product_id=9)
    )
    assert values(carts.product_outcomes(events)) == [(1, 3, 1, 1, 1, 0.6667)]


def test_abandoned_items_use_max_price_at_latest_timestamp(spark):
    events = make_clean_events_df(
        spark,
        *(
            make_event("cart", time, price=price)
            for time, price in ((0, 99), (9, 5), (9, 7))
        ),
        make_event("remove_from_cart", -1),
        *(
            make_event(event_type, product_id=2)
            for event_type in ("cart", "remove_from_cart")
        ),
        *(
            make_event(event_type, user_id=2, product_id=product)
            for product, event_type in enumerate(("cart", "purchase"))
        ),
    )
    assert values(carts.abandoned_items(events).drop("session_id")) == [
        (1, 1, 2, timestamp_at(9), 7, 14)
    ]


def test_purchase_to_cart_asof_join_is_inclusive_and_breaks_ties_by_max_price(spark):
    events = make_clean_events_df(
        spark,
        *(
            make_event("cart", 5, price=price, user_session="earlier")
            for price in (30, 25)
        ),
        *(make_event("purchase", time) for time in (4, 5, 8, 8)),
    )
    lags = collect_multiset(carts.purchase_lags(events), "lag_seconds", "price_change")
    assert lags == {(None, None): 1, (0, -10): 1, (3, -10): 2}


def test_gap_of_exactly_30_minutes_does_not_split_visit(spark):
    events = make_clean_events_df(
        spark,
        make_event("cart", 1),
        make_event("view", 1801, user_session="b"),
        make_event("purchase", 3602),
    )
    assert sorted(values(users.sessionize_visits(events))) == [
        (1, 1, timestamp_at(1), timestamp_at(1801), 2, 2, True),
        (1, 2, timestamp_at(3602), timestamp_at(3602), 1, 1, False),
    ]


def test_retention_uses_calendar_months_and_parsed_user_ids(spark):
    events = make_clean_events_df(
        spark,
        make_event("view", FEBRUARY_OFFSET - 1),
        make_event("purchase", FEBRUARY_OFFSET, user_id="001"),
        make_event(user_id=2),
    )
    assert sorted(values(users.compute_cohort_retention(events))) == [
        ("2024-01", 0, 2, 2, 0, 1.0),
        ("2024-01", 1, 2, 1, 1, 0.5),
    ]


def test_user_history_includes_only_sessions_ended_before_session_start(spark):
    later_events = [make_event("cart", time, user_session=time) for time in (10, 11)]
    sessions = make_sessions_df(
        spark, make_event("view", 0), make_event("purchase", 10), *later_events
    )
    assert sorted(
        values(features.user_history(sessions).drop("session_id", "user_id"))
    ) == [
        (timestamp_at(10), 0, 0, 0, 0, None),
        (timestamp_at(11), 2, 1, 1, 20, 1),
    ]


def test_first_cart_features_include_same_second_events_and_exclude_purchases(spark):
    events = make_clean_events_df(
        spark,
        make_event("purchase", 0, price=500, category_code="home"),
        make_event("view", 3),
        make_event("cart", 7),
        make_event("remove_from_cart", 7, product_id=2),
        make_event("cart", 8, price=900),
    )
    columns = (
        "label_abandonment",
        "duration_seconds",
        "cart_count",
        "remove_count",
        "max_event_price",
        "first_category",
    )
    assert values(features.first_cart_features(events), *columns) == [
        (0, 4, 1, 1, 20.0, "toys")
    ]


def test_duplicate_audit_counts_event_as_new_in_earliest_file(spark):
    events = make_clean_events_df(
        spark,
        *(make_event(source_file=name, brand=name) for name in "abccd"),
        make_event("cart", source_file="a"),
    )
    assert sorted(
        values(
            audits.audit_duplicate_events(
                events, make_landing_files_df(spark, b=9, c=5, d=5)
            )
        )
    ) == [
        ("a", 2, 1, 1, 0),
        ("b", 1, 0, 1, 0),
        ("c", 2, 1, 0, 1),
        ("d", 1, 0, 1, 0),
    ]


def test_lateness_counts_whole_days_and_keeps_unmatched_files(spark):
    events = make_clean_events_df(
        spark, *(make_event(source_file=name) for name in "abcd")
    )
    report = audits.arrival_lateness(
        events, make_landing_files_df(spark, a=-5, b=DAY - 1, c=DAY)
    )
    assert set(values(report.drop("event_type"))) == {
        (0, 2, 0.5),
        (1, 1, 0.75),
        (None, 1, 1.0),
    }


def test_predictor_drift_groups_tied_values(spark):
    baseline_df, current_df = (
        make_df(spark, [{"view_count": n} for n in counts], FEATURES.schema)
        for counts in ([None, 1, 1, 3], [1, 3])
    )
    drift = {
        name: stats
        for name, *stats in values(profiles.predictor_drift(baseline_df, current_df))
    }
    assert (drift["view_count"], drift["cart_count"]) == (
        [4, 2, 1.25, 2.0, 0.25],
        [4, 2, 0.0, 0.0, 0.0],
    )


def test_predictor_profile_fills_missing_values_with_zero(spark):
    prices = [(0, None), (0, float("nan")), (1, 4.0), (1, 4.0)]
    rows = [
        {"label_abandonment": label, "avg_event_price": price, "start_hour": 9}
        for label, price in prices
    ]
    profile = {
        name: stats
        for name, *stats in values(
            profiles.predictor_profile(make_df(spark, rows, FEATURES.schema))
        )
    }
    assert (profile["avg_event_price"], profile["start_hour"]) == (
        [2, 4, 0, pytest.approx(1)],
        [0, 9, 9, None],
    )


def test_leakage_check_flags_auc_at_or_above_99_percent(spark):
    scores_by_model = {
        f"{errors} wrong": [(0, 0.2)]
        + [(1, 0.1)] * errors
        + [(1, 0.3)] * (100 - errors)
        for errors in (1, 2)
    }
    report = evaluation.check_leakage(
        make_scores_df(spark, scores_by_model | {"one label": [(1, 0.9)]})
    )
    assert sorted(values(report, "auc_roc", "suspect"), key=str) == [
        (0.98, False),
        (0.99, True),
        (None, False),
    ]


def test_isotonic_calibration_pools_ranges_with_non_increasing_rates(spark):
    levels = calibration.fit_isotonic_calibration(
        make_scores_df(spark, {"model": LABELLED_SCORES})
    )
    assert sorted(values(levels.drop("modelo"))) == [
        (1, 0.0, 0.2, 2, 0, 0.0),
        (2, 0.5, 0.5, 2, 1, 0.5),
        (3, 0.6, 0.9, 4, 3, 0.75),
    ]


def test_deduplicates_events_regardless_of_formatting_or_lateness(warehouse):
    reformatted_duplicate = make_event(
        " VIEW ", event_time="2024-01-06 12:00:00 +02:00", brand="other", price="2e1"
    )
    arrivals = [
        [make_event(), make_event(), make_event("view", 90 * DAY)],
        [reformatted_duplicate, make_event(price="20.01")],
    ]
    row_counts = collect_states_per_arrival(
        warehouse,
        keep_unique_events,
        arrivals,
        lambda: warehouse.read(UNIQUE_EVENTS).count(),
    )
    assert row_counts == [2, 3]
