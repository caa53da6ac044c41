"""Tests that jobs avoid unnecessary shuffles, storage and sorts, and that session partitioning does not affect results."""

import re
from dataclasses import replace

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, rpad, spark_partition_id

from cartflow.models import classifiers, inputs
from cartflow.operators import features, layout, sessions, skew
from cartflow.operators.arrivals import Arrivals
from cartflow.plans import batch_loads
from cartflow.runtime import default_settings, materialize
from cartflow.sources import tables
from cartflow.streaming import carts, repeats, reports, runner
from tests.support import (
    collect_multiset,
    make_clean_events_df,
    make_event,
    make_raw_events_df,
    collect_states_per_arrival,
)

# Synthetic events: one long session with a purchase near its end, and ten short sessions.
EVENT_TYPES = ("view", "cart", "remove_from_cart")
EVENTS = [
    *(
        make_event(
            EVENT_TYPES[n % 3],
            n // 2,
            product_id=n % 7,
            brand=f"b{n % 4}",
            category_id=n % 2 or None,
        )
        for n in range(40)
    ),
    *(
        make_event(
            EVENT_TYPES[n % 3], n, user_id=2 + n // 3, product_id=n // 2, price=n + 1
        )
        for n in range(30)
    ),
    make_event("purchase", 15),
    make_event("purchase", 99, user_id=2),
]

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def count_nodes(capsys):
    def count_plan_nodes(df, node_name):
        df.explain("formatted")
        return len(
            re.findall(
                rf"^\(\d+\) {node_name}\b", capsys.readouterr().out, re.MULTILINE
            )
        )

    return count_plan_nodes


def count_shuffled_rows(executed_df, column):
    """Count the records written by shuffles that include ``column``. The DataFrame must already be executed."""

    def count_in_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        child_total = sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    return count_in_subtree(executed_df._jdf.queryExecution().executedPlan())


def test_live_features_shuffle_once_and_are_unchanged_by_skew_handling(
    spark, count_nodes, monkeypatch
):
    events_df = make_clean_events_df(spark, *EVENTS)
    features_df = features.live_features(events_df)
    assert (
        count_nodes(features_df, "Exchange"),
        count_nodes(features_df, "Scan ExistingRDD"),
    ) == (1, 0)
    monkeypatch.setattr(layout, "LARGE_SESSION_ROWS", 10)
    assert collect_multiset(features.live_features(events_df)) == collect_multiset(
        features_df
    )


def test_rollup_with_layout_shuffles_once_and_is_unchanged_by_skew_handling(
    spark, count_nodes, monkeypatch
):
    events_df = make_clean_events_df(spark, *EVENTS)
    baseline_df = sessions.roll_up_sessions(
        events_df, layout=layout.SessionLayout.of(events_df)
    )
    assert count_nodes(baseline_df, "Exchange") == 1
    monkeypatch.setattr(layout, "LARGE_SESSION_ROWS", 10)
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 8)
    skewed_layout = layout.SessionLayout.of(events_df)
    assert (skewed_layout.tasks, len(skewed_layout.large)) == (4, 1)
    assert collect_multiset(
        sessions.roll_up_sessions(events_df, layout=skewed_layout)
    ) == collect_multiset(baseline_df)
    assert collect_multiset(sessions.roll_up_sessions(events_df)) == collect_multiset(
        baseline_df
    )


def test_streams_use_concurrent_writers_and_restore_spark_conf(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    writer_limits = []
    spark.range(3).write.parquet(input_dir)

    def record_writer_limit(*_):
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_SETTING)))

    stream_df = spark.readStream.schema("id bigint").parquet(input_dir)
    runner.run(
        spark,
        runner.for_each_batch(
            stream_df, warehouse, tables.CLEAN_EVENTS, record_writer_limit
        ),
    )
    assert writer_limits[0] > 12 and spark.conf.get(MAX_FILE_WRITERS_SETTING) == "0"


def test_multi_month_load_does_not_sort_events(
    spark, warehouse, count_nodes, monkeypatch
):
    original_sql, results_by_sql = type(spark).sql, {}

    def sql_spy(session, sql_text, **kwargs):
        results_by_sql[sql_text] = original_sql(session, sql_text, **kwargs)
        return results_by_sql[sql_text]

    monkeypatch.setattr(type(spark), "sql", sql_spy)
    interleaved_df = make_raw_events_df(
        spark, *(make_event("view", n % 2 * 31 * 86_400) for n in range(6))
    ).coalesce(1)
    batch_loads.load_clean_events(interleaved_df, warehouse)
    [insert_df] = (
        result_df
        for sql_text, result_df in results_by_sql.items()
        if sql_text.startswith("INSERT")
    )
    assert (
        count_nodes(insert_df, "WriteFiles") > 0 and count_nodes(insert_df, "Sort") == 0
    )
    assert collect_multiset(warehouse.read(tables.CLEAN_EVENTS), "event_month") == {
        1: 3,
        2: 3,
    }


def test_large_forest_fits_run_sequentially_without_node_cache_and_score_identically(
    spark, monkeypatch
):
    train_df = inputs.with_class_weights(
        materialize(features.live_features(make_clean_events_df(spark, *EVENTS)))
    )
    forests = [
        classifiers.FOREST.with_settings(numTrees=3, maxDepth=depth) for depth in (2, 3)
    ]
    original_fit = RandomForestClassifier.fit
    call_log = []

    def fit_and_score():
        return [
            collect_multiset(classifiers.score(model, train_df))
            for model in classifiers.fit(train_df, forests).models
        ]

    def fit_spy(estimator, df):
        call_log.append(("start", estimator.getCacheNodeIds()))
        model = original_fit(estimator, df)
        call_log.append("end")
        return model

    parallel_scores = fit_and_score()
    monkeypatch.setattr(classifiers, "LARGE_FIT_ROWS", 1)
    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    assert fit_and_score() == parallel_scores
    assert call_log == [("start", False), "end"] * 2


@pytest.mark.usefixtures("like_a_cluster")
def test_first_cart_features_use_broadcast_join_for_skewed_session(
    spark, count_nodes, monkeypatch
):
    events_df = make_clean_events_df(spark, *EVENTS)
    expected = collect_multiset(features.first_cart_features(events_df))
    monkeypatch.setattr(skew.broadcast_if_small, "__defaults__", (0,))
    monkeypatch.setattr(layout, "LARGE_SESSION_ROWS", 10)
    result_df = features.first_cart_features(events_df)
    assert count_nodes(result_df, "BroadcastHashJoin") > 0
    assert collect_multiset(result_df) == expected


def test_unbought_carts_do_not_checkpoint_string_session_ids(warehouse, monkeypatch):
    dataframe_cls = type(warehouse.spark.range(0))
    checkpointed_dtypes = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_dtypes.extend(df.dtypes) or original_checkpoint(df),
    )
    collect_states_per_arrival(
        warehouse, carts.keep_unbought_carts, [EVENTS], lambda: None
    )
    assert checkpointed_dtypes and ("session_id", "string") not in checkpointed_dtypes


def test_deduplicates_on_binary_ids_and_stores_string_ids(
    spark, warehouse, monkeypatch
):
    original_deduplicate = repeats.first_sightings
    input_dtypes = []
    monkeypatch.setattr(
        repeats,
        "first_sightings",
        lambda df: input_dtypes.extend(df.dtypes) or original_deduplicate(df),
    )
    collect_states_per_arrival(
        warehouse, repeats.keep_unique_events, [EVENTS * 2], lambda: None
    )
    assert ("session_id", "binary") in input_dtypes
    assert collect_multiset(warehouse.read(tables.UNIQUE_EVENTS)) == collect_multiset(
        make_clean_events_df(spark, *EVENTS), *tables.UNIQUE_EVENTS.columns
    )


def test_summary_with_layout_sorts_only_after_shuffle(spark, count_nodes):
    events_df = make_clean_events_df(spark, *EVENTS)
    summary_df = sessions.summarize_sessions(
        events_df, layout.SessionLayout.of(events_df)
    )
    assert (count_nodes(summary_df, "Exchange"), count_nodes(summary_df, "Sort")) == (
        1,
        1,
    )
    assert collect_multiset(summary_df) == collect_multiset(
        sessions.summarize_sessions(events_df)
    )


def test_replay_stages_batches_with_concurrent_writers(spark, warehouse, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(writer, path):
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_SETTING)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    collect_states_per_arrival(
        warehouse, reports.keep_hourly_activity, [EVENTS], lambda: None
    )
    assert writer_limits[0] > 3


def test_tables_use_zstd_without_extra_table_properties(spark, warehouse):
    batch_loads.load_clean_events(make_raw_events_df(spark, *EVENTS), warehouse)
    data_files = warehouse.read(tables.CLEAN_EVENTS).inputFiles()
    assert data_files and all(path.endswith(".zstd.parquet") for path in data_files)
    properties_df = spark.sql(
        f"SHOW TBLPROPERTIES {warehouse.full_name(tables.CLEAN_EVENTS)}"
    )
    assert dict(properties_df.collect()) == tables.CLEAN_EVENTS.tags


def test_classifiers_materialize_training_data_once_and_match_individual_fits(
    spark, monkeypatch
):
    train_df = inputs.with_class_weights(
        materialize(features.live_features(make_clean_events_df(spark, *EVENTS)))
    )
    forest = replace(
        classifiers.FOREST.with_settings(numTrees=3, maxDepth=2), single_task_rows=4
    )
    classifier_specs = [classifiers.LOGISTIC.with_settings(maxIter=3), forest]
    materialized_dfs = []

    def fit_and_score(*specs):
        return [
            collect_multiset(classifiers.score(model, train_df))
            for model in classifiers.fit(train_df, specs).models
        ]

    individual_scores = fit_and_score(classifier_specs[0]) + fit_and_score(
        classifier_specs[1]
    )
    monkeypatch.setattr(
        classifiers,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    assert fit_and_score(*classifier_specs) == individual_scores
    assert len(materialized_dfs) == 1


def test_rollup_splits_skewed_session_from_one_input_partition_across_tasks(
    spark, monkeypatch
):
    events_df = make_clean_events_df(
        spark, *(make_event("view", n, product_id=n % 9) for n in range(400))
    ).coalesce(1)
    expected = collect_multiset(sessions.roll_up_sessions(events_df))
    original_shuffle = sessions.shared_shuffle
    shuffled_dfs = []
    monkeypatch.setattr(layout, "LARGE_SESSION_ROWS", 10)
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(
        sessions,
        "shared_shuffle",
        lambda *args: shuffled_dfs.append(original_shuffle(*args)) or shuffled_dfs[-1],
    )
    assert (
        collect_multiset(
            sessions.roll_up_sessions(
                events_df, layout=layout.SessionLayout.of(events_df)
            )
        )
        == expected
    )
    assert (
        max(collect_multiset(shuffled_dfs[0].select(spark_partition_id())).values())
        < 80
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_first_cart_features_shuffle_large_input_once_into_target_size_partitions(
    spark, count_nodes, monkeypatch
):
    events_df = make_clean_events_df(spark, *EVENTS)
    expected = collect_multiset(features.first_cart_features(events_df))
    monkeypatch.setattr(skew.broadcast_if_small, "__defaults__", (0,))
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 4)
    result_df = features.first_cart_features(events_df)
    assert (
        count_nodes(result_df, "Exchange"),
        count_nodes(result_df, "SortMergeJoin"),
    ) == (1, 0)
    assert result_df.rdd.getNumPartitions() == len(EVENTS) // 4
    assert collect_multiset(result_df) == expected


@pytest.mark.parametrize(
    ("kinds", "seconds"),
    [(EVENT_TYPES, 20), ((*EVENT_TYPES, "purchase"), 16), (("view", "purchase"), 0)],
)
def test_skewed_session_shuffles_aggregates_only_until_cart_closes(
    spark, monkeypatch, kinds, seconds
):
    events_df = make_clean_events_df(
        spark,
        *(row for row in EVENTS if row["user_id"] != "1" or row["event_type"] in kinds),
    )
    expected = collect_multiset(features.live_features(events_df))
    original_running_agg = sessions.over_rows_so_far
    input_row_counts = []

    def running_agg_spy(df, **kwargs):
        input_row_counts.append(df.count())
        return original_running_agg(df, **kwargs)

    monkeypatch.setattr(layout, "LARGE_SESSION_ROWS", 10)
    monkeypatch.setattr(sessions, "over_rows_so_far", running_agg_spy)
    assert collect_multiset(features.live_features(events_df)) == expected
    assert input_row_counts == [seconds]


def test_append_stream_splits_backlog_into_bounded_partitions(
    spark, warehouse, tmp_path
):
    # About 40 MB of synthetic padding, which a single-core SparkSession would otherwise read in one task.
    input_dir = str(tmp_path / "inbox")
    padding_col = rpad(col("id").cast("string"), 10_000, "x")
    spark.range(4_000, numPartitions=4).withColumn("filler", padding_col).write.parquet(
        input_dir, compression="none"
    )
    table = tables.Table("readers", "Made up", {"layer": "gold"}, "task int")
    stream_df = (
        spark.readStream.schema("id bigint")
        .parquet(input_dir)
        .select(spark_partition_id().alias("task"))
    )
    with default_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        runner.run(spark, warehouse.append_stream(table, stream_df))
    rows_per_task = collect_multiset(warehouse.read(table)).values()
    assert max(rows_per_task) < sum(rows_per_task) == 4_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_replay_stages_month_of_daily_batches_with_concurrent_writers_and_preserves_rows(
    spark, monkeypatch
):
    daily_batches = Arrivals(
        spark.range(93, numPartitions=1).withColumn("arrival", col("id") % 31), 31
    )
    original_parquet = DataFrameWriter.parquet
    writer_limits = []
    written_rows = []

    def parquet_spy(writer, path):
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_SETTING)))
        original_parquet(writer, path)
        written_rows.append(collect_multiset(spark.read.parquet(path)))

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(runner, "run", lambda *_: None)
    runner.replay(spark, daily_batches, lambda stream_df: stream_df.writeStream)
    assert writer_limits[0] > len(daily_batches) and written_rows == [
        collect_multiset(daily_batches.numbered)
    ]
