"""Test that skewed keys are split across tasks and that query plans scale to large inputs."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when
from cartflow.operators import features, skew, users
from cartflow.operators.queries import valid_events
from cartflow.operators.sessions import roll_up_sessions
from cartflow.runtime import default_settings, materialize
from tests.support import make_clean_events_df, make_event, make_df, sample_dir, values

on_many_partitions = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(5)
    keys = (
        ["huge"] * 600
        + [None] * 150
        + [f"small-{rng.randrange(60)}" for _ in range(250)]
    )
    rng.shuffle(keys)
    return [
        {"key": key, "time": time, "amount": rng.choice((None, *range(9)))}
        for time, key in enumerate(keys)
    ]


@on_many_partitions
def test_aggregate_preceding_rows_matches_python_reference(spark, readings):
    result = skew.aggregate_preceding_rows(
        make_df(spark, readings, "key string, time int, amount int"),
        keys=["key"],
        order=[desc("time")],
        later_total=skew.total("amount"),
        next_time=skew.smallest("time"),
        last_time=skew.largest("time"),
    )
    expected = []
    for row in readings:
        later_rows = [
            other for other in readings[row["time"] + 1 :] if other["key"] == row["key"]
        ]
        times = [other["time"] for other in later_rows] or [None]
        expected.append(
            (
                row["time"],
                sum(other["amount"] or 0 for other in later_rows),
                times[0],
                times[-1],
            )
        )
    assert (
        sorted(values(result, "time", "later_total", "next_time", "last_time"))
        == expected
    )


@on_many_partitions
def test_aggregate_over_group_matches_python_reference(spark, readings):
    df = make_df(spark, readings, "key string, time int, amount int")
    result = skew.aggregate_over_group(
        df, keys=["key"], spread_by=["time"], whole=skew.total("amount")
    )
    expected = [
        (
            row["time"],
            sum(
                other["amount"] or 0 for other in readings if other["key"] == row["key"]
            ),
        )
        for row in readings
    ]
    assert sorted(values(result, "time", "whole")) == expected


@on_many_partitions
@pytest.mark.parametrize("count", [0, 1, 3, 400])
def test_hash_collisions_do_not_merge_keys_for_any_block_count(spark, count):
    # Spark's hash functions skip nulls, so these two keys collide.
    keys = [{"left": 7, "right": None}, {"left": None, "right": 7}]
    df = make_df(
        spark,
        [keys[time % 2] | {"time": time} for time in range(count)],
        "left int, right int, time int",
    )
    numbered_df = skew.aggregate_preceding_rows(
        df, ["left", "right"], ["time"], before=skew.total(lit(1))
    )
    assert sorted(values(numbered_df, "time", "before")) == [
        (time, time // 2) for time in range(count)
    ]


@on_many_partitions
def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=16).select(
        lit("robot").alias("key"), lit(0).alias("time")
    )
    numbered_df = skew.aggregate_preceding_rows(
        duplicates_df, ["key"], ["time"], before=skew.total(lit(1))
    )
    row_numbers, partition_ids = zip(
        *values(numbered_df.select("before", spark_partition_id()))
    )
    assert sorted(row_numbers) == list(range(8000))
    assert max(Counter(partition_ids).values()) <= 2000


def test_repeat_rows_distributes_output_across_partitions(spark):
    counts = {"once": 1, "exactly full": 100, "flood": 5001}
    df = make_df(
        spark,
        [{"name": name, "n": count} for name, count in counts.items()],
        "name string, n bigint",
    )
    names, partition_ids = zip(
        *values(
            skew.repeat_rows(df, "n", per_task=100).select("name", spark_partition_id())
        )
    )
    assert Counter(names) == counts
    assert max(Counter(partition_ids).values()) <= 1500


@on_many_partitions
def test_broadcasts_only_when_measured_size_is_within_threshold(spark, plan_of):
    large_df = spark.range(1000)
    narrow_df = spark.range(10)
    wide_df = narrow_df.withColumn("text", lit("x" * 1000))
    assert "BroadcastHashJoin" in plan_of(
        large_df.join(skew.broadcast_if_small(narrow_df, max_bytes=5000), "id")
    )
    assert "BroadcastHashJoin" not in plan_of(
        large_df.join(skew.broadcast_if_small(wide_df, max_bytes=5000), "id")
    )


@on_many_partitions
def test_skew_join_splits_hot_key_when_other_side_is_too_large_to_broadcast(
    spark, plan_of
):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, 0).otherwise(col("id"))
    )
    key_counts_df = skew.broadcast_if_small(df.groupBy("key").count(), max_bytes=0)
    low_threshold_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with default_settings(spark, low_threshold_settings):
        joined_df = df.join(key_counts_df, "key")
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in plan_of(joined_df)


@pytest.fixture(scope="module")
def hot_events(spark):
    """Skewed events: a bot with one huge session and many small ones, and a token shared by most other users."""
    bot_large_session = [
        make_event("cart" if n else "view", n, product_id=n) for n in range(6000)
    ]
    bot_small_sessions = [make_event("view", user_session=n) for n in range(1500)]
    shared_token_events = [
        make_event("view", user_id=n, user_session="shared") for n in range(1500)
    ]
    normal_events = [
        make_event(event_type, user_id=n, user_session=n)
        for n in range(200)
        for event_type in ("view", "cart")
    ]
    return materialize(
        make_clean_events_df(
            spark,
            *bot_large_session,
            *bot_small_sessions,
            *shared_token_events,
            *normal_events,
        ).repartition(8)
    )


def test_cleaning_parses_once_prunes_columns_and_avoids_shuffle(spark, plan_of):
    plan = plan_of(
        valid_events(spark, sample_dir("sf0.001")).select(
            "event_date", "event_hour", "rango_precio"
        )
    )
    assert plan.count("HH:mm:ss z") == 1
    assert "brand" not in plan and "Exchange" not in plan


def test_rollup_scans_events_once_without_buffering_sessions(spark, plan_of):
    sessions = roll_up_sessions(valid_events(spark, sample_dir("sf0.001")))
    sessions.toArrow()
    plan = plan_of(sessions)
    assert (
        "collect_" not in plan and "Window" not in plan and "SPARK_PARTITION_ID" in plan
    )
    final_plan = plan.partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan
