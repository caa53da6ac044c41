"""Tests that every estimate is within its documented error bound of the exact result."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, date_add, lit, when
from cartflow.models.queries import auc_metrics
from cartflow.operators import sketches
from cartflow.operators.queries import (
    approx_most_removed_products,
    approx_price_quantiles,
    valid_events,
)
from cartflow.plans.queries import approx_funnel_users
from tests.support import (
    collect_multiset,
    make_clean_events_df,
    make_event,
    sample_dir,
    values,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return (
        sample_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


@pytest.fixture(scope="module")
def many_removals(spark):
    """Generate removal events whose product, price and user cardinalities exceed sketch capacity.

    Some products have counts close to the heavy-hitter threshold.
    """
    row_id = col("id")
    permuted_id = row_id * 7919 % 200_000
    return spark.range(200_000, numPartitions=8).select(
        lit("remove_from_cart").alias("event_type"),
        lit("toys").alias("category_level_1"),
        date_add(lit("2024-01-20").cast("date"), (row_id / 10_000).cast("int")).alias(
            "event_date"
        ),
        (row_id % 70_000).alias("user_id"),
        (row_id % 150_000).cast("string").alias("session_id"),
        (permuted_id * permuted_id / 1000 + 1).cast("decimal(18,2)").alias("price"),
        when(permuted_id < 1000, -1)
        .when(permuted_id < 1799, -2)
        .when(permuted_id < 70_000, -3)
        .otherwise(permuted_id)
        .alias("product_id"),
    )


def check_reach(estimates, events):
    ids_by_group = defaultdict(list)
    for event_date, event_type, user_id, session_id in values(
        events, "event_date", "event_type", "user_id", "session_id"
    ):
        for period in (f"{event_date:%Y-%m}", "all"):
            ids_by_group[period, event_type].append((user_id, session_id))
    assert sorted(values(estimates)) == [
        (
            *key,
            len(rows),
            *(pytest.approx(len(set(ids)), rel=0.05, abs=2) for ids in zip(*rows)),
        )
        for key, rows in sorted(ids_by_group.items())
    ]


def check_quantiles(estimates, events):
    prices_by_group = defaultdict(list)
    for event_type, category, price in sorted(
        values(events, "event_type", "category_level_1", "price")
    ):
        if event_type in ("purchase", "remove_from_cart"):
            prices_by_group[event_type, category].append(price)
    for event_type, category, count, *quantiles in values(estimates):
        prices = prices_by_group.pop((event_type, category))
        assert count == len(prices) and quantiles == sorted(quantiles)
        for price, rank in zip(quantiles, sketches.PRICE_QUANTILES.values()):
            positions = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert any(
                abs(position - rank * count) <= 1 + 0.01 * count
                for position in positions
            )
    assert not prices_by_group


def check_leaders(estimates, events):
    exact_counts = collect_multiset(
        events.filter("event_type = 'remove_from_cart'"), "product_id"
    )
    total_removals = exact_counts.total()
    heavy_hitters = values(estimates)
    for product_id, estimated_count, reported_total in heavy_hitters:
        assert (
            reported_total == total_removals
            and exact_counts[product_id] >= 0.004 * total_removals
        )
        assert abs(estimated_count - exact_counts[product_id]) <= 0.001 * total_removals
    assert {
        product_id
        for product_id in exact_counts
        if exact_counts[product_id] >= 0.005 * total_removals
    } <= {row[0] for row in heavy_hitters}


def assert_auc_estimates_close(estimates, exact_metrics):
    assert sorted(values(estimates, "modelo", "scored_rows", "auc_roc", "auc_pr")) == [
        (
            model,
            positives + negatives,
            pytest.approx(auc_roc, abs=0.005),
            pytest.approx(auc_pr, abs=0.01),
        )
        for model, positives, negatives, auc_roc, auc_pr in sorted(
            values(
                exact_metrics, "modelo", "positives", "negatives", "auc_roc", "auc_pr"
            )
        )
    ]


@pytest.mark.parametrize(
    ("query", "check"),
    [
        (approx_funnel_users, check_reach),
        (approx_price_quantiles, check_quantiles),
        (approx_most_removed_products, check_leaders),
    ],
)
def test_estimates_are_within_error_bounds(spark, data_dir, query, check):
    check(query(spark, data_dir), valid_events(spark, data_dir))


def test_estimates_are_within_error_bounds_beyond_sketch_capacity(many_removals):
    check_reach(
        sketches.estimate_reach_by_period(
            sketches.build_daily_reach_sketches(many_removals)
        ),
        many_removals,
    )
    check_quantiles(sketches.estimate_price_quantiles(many_removals), many_removals)
    check_leaders(sketches.find_most_removed_products(many_removals), many_removals)


def test_price_quantiles_preserve_decimal_precision(spark):
    price = Decimal("9999999999999999.99")
    assert values(
        sketches.estimate_price_quantiles(
            make_clean_events_df(spark, make_event("purchase", price=price))
        ),
        "p50",
    ) == [price]
