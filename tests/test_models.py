"""Test model training, explanation and validation against held-out data and NumPy reference implementations."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql.functions import col, expr, format_string, lit, when

from cartflow.models import (
    encoding,
    evaluation,
    explanations,
    inputs,
    queries,
    registry,
)
from cartflow.models.classifiers import FOREST, LOGISTIC, score, train, train_and_score
from cartflow.operators.features import LABEL, NUMERIC_PREDICTORS, PREDICTORS
from cartflow.operators.queries import first_cart_features
from cartflow.sources.datasets import CART_SESSIONS, SCORED_SESSIONS
from cartflow.sources.tables import RUN_HISTORY
from tests import awkward
from tests.support import (
    collect_multiset,
    make_df,
    pairwise_auc,
    collect_records,
    sample_dir,
    start_session,
    values,
)

SMALL_FOREST = FOREST.with_settings(numTrees=10, maxDepth=4)


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic sessions with missing values and edge-case categories, where only removals predict the label."""
    return make_df(spark, awkward.generate_cart_sessions(1500), CART_SESSIONS.schema)


@pytest.fixture(scope="module")
def predictions(spark, data_dir):
    trainers = {
        LOGISTIC.name: queries.train_logistic_model,
        FOREST.name: queries.train_forest_model,
    }
    return {
        name: query(spark, data_dir).toPandas().set_index("session_id")
        for name, query in trainers.items()
    }


def log_loss(log_odds, labels, weights):
    return np.average(
        np.logaddexp(0, np.where(labels == 1, -log_odds, log_odds)), weights=weights
    )


def fit_reference_logistic_regression(matrix, labels, weights):
    """Minimize log loss with damped Newton steps and return the log odds and standardized coefficients."""
    design = np.column_stack(
        [np.ones(len(matrix)), (matrix - matrix.mean()) / matrix.std()]
    )
    labels = labels.to_numpy()
    weights = weights.to_numpy()
    coefficients = np.zeros(design.shape[1])
    for _ in range(80):
        probs = np.exp(-np.logaddexp(0, -design @ coefficients))
        hessian = design.T * (weights * probs * (1 - probs)) @ design
        coefficients += (
            np.linalg.lstsq(
                hessian, design.T @ (weights * (labels - probs)), rcond=1e-12
            )[0]
            / 2
        )
    return design @ coefficients, coefficients[1:]


@pytest.mark.parametrize(
    ("name", "lowest_area"), [(LOGISTIC.name, 0.58), (FOREST.name, 0.70)]
)
def test_models_beat_random_baseline_on_test_split_without_leakage(
    predictions, name, lowest_area
):
    scores_pdf = predictions[name]
    assert (
        scores_pdf.probability.between(0, 1).all()
        and (scores_pdf.prediction == (scores_pdf.probability > 0.5)).all()
    )
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    assert lowest_area < pairwise_auc(test_pdf[LABEL], test_pdf.probability) < 0.95
    assert (test_pdf.prediction == test_pdf[LABEL]).groupby(
        test_pdf[LABEL]
    ).mean().min() >= 0.3


def test_exact_auc_matches_mllib_without_binning(spark, predictions):
    scores = spark.createDataFrame(predictions[FOREST.name].round(2)).withColumn(
        "modelo", lit("tied")
    )
    [metrics] = collect_records(evaluation.evaluate(scores))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=LABEL, numBins=0
    )
    for metric, mllib_metric in (
        ("auc_roc", "areaUnderROC"),
        ("auc_pr", "areaUnderPR"),
    ):
        assert metrics[metric] == pytest.approx(
            evaluator.setMetricName(mllib_metric).evaluate(scores), abs=1e-12
        )


def test_coefficients_reproduce_scores_and_nearly_minimize_log_loss(
    spark, data_dir, predictions
):
    coef_pdf = (
        queries.logistic_coefficients(spark, data_dir).toPandas().set_index("feature")
    )
    intercept = coef_pdf.coef[explanations.INTERCEPT]
    ranked = coef_pdf.dropna().sort_values("rank_no")
    assert (
        list(ranked.rank_no) == list(range(1, len(coef_pdf)))
        and ranked.coef.abs().is_monotonic_decreasing
    )
    assert ranked.coef["remove_count"] > 0

    vectors_pdf = queries.feature_vectors(spark, data_dir).toPandas()
    matrix = vectors_pdf.pivot(
        index="session_id", columns="feature", values="feature_value"
    ).fillna(0)
    pdf = predictions[LOGISTIC.name].assign(
        log_odds=intercept + matrix @ ranked.coef,
        weight=queries.model_inputs(spark, data_dir)
        .toPandas()
        .set_index("session_id")
        .weight,
    )
    np.testing.assert_allclose(
        1 / (1 + np.exp(-pdf.log_odds)), pdf.probability, atol=1e-9
    )

    pdf = pdf[pdf.split == "train"]
    optimal_log_odds, _ = fit_reference_logistic_regression(
        matrix.loc[pdf.index], pdf[LABEL], pdf.weight
    )
    assert log_loss(pdf.log_odds, pdf[LABEL], pdf.weight) <= 1.02 * log_loss(
        optimal_log_odds, pdf[LABEL], pdf.weight
    )


def test_feature_importances_are_normalized_and_ranked(spark, data_dir):
    importances = (
        queries.forest_importance(spark, data_dir).toPandas().sort_values("rank_no")
    )
    assert (
        importances.importancia.sum() == pytest.approx(1)
        and importances.importancia.is_monotonic_decreasing
    )
    assert list(importances.in_top_10) == [
        rank <= 10 for rank in range(1, len(importances) + 1)
    ]
    assert "duration_seconds" in set(
        importances.feature[:3]
    ) and "event_count" not in set(importances.feature)
    assert "remove_count" in set(importances.feature[:10])


def assert_odds_ratios_match(result, features):
    pdf = inputs.model_inputs(features).toPandas()
    varying_cols = [name for name in NUMERIC_PREDICTORS if pdf[name].nunique() > 1]
    coefs = dict(
        zip(
            varying_cols,
            fit_reference_logistic_regression(
                pdf[varying_cols], pdf[LABEL], pdf.weight
            )[1],
        )
    )
    assert values(result) == [
        (
            name,
            pytest.approx(pdf[name].std()),
            pytest.approx(np.exp(coefs.get(name, 0))),
        )
        for name in NUMERIC_PREDICTORS
    ]


def test_odds_ratios_match_reference_fit(spark, data_dir):
    assert_odds_ratios_match(
        queries.logistic_odds_ratios(spark, data_dir),
        CART_SESSIONS.read(spark, data_dir),
    )


@pytest.mark.parametrize("newton_steps", [30, 1])
def test_odds_ratios_converge_with_constant_predictors_for_both_solvers(
    planted, monkeypatch, newton_steps
):
    monkeypatch.setattr(explanations, "_NEWTON_STEPS", newton_steps)
    assert_odds_ratios_match(explanations.odds_ratios(planted), planted)


def test_odds_ratio_fit_terminates_without_unique_optimum(planted):
    degenerate_df = planted.withColumns(
        {"view_count": col(LABEL), "cart_count": col("remove_count")}
    )
    assert values(explanations.odds_ratios(degenerate_df), "feature") == list(
        NUMERIC_PREDICTORS
    )


def test_forest_learns_synthetic_signal_and_round_trips_through_registry(
    spark, warehouse, planted
):
    model = train(planted, SMALL_FOREST)
    assert (
        explanations.forest_importance(spark, model).first().feature == "remove_count"
    )

    registry.save_model(warehouse, "forest", model)
    loaded_model = registry.load_model(warehouse, "forest")
    unseen_df = planted.withColumn("first_category", lit("never seen"))
    assert values(score(loaded_model, unseen_df), "probability") == values(
        score(model, unseen_df), "probability"
    )
    assert encoding.feature_names(loaded_model) == encoding.feature_names(model)
    with pytest.raises(FileExistsError):
        registry.save_model(warehouse, "forest", model)
    with pytest.raises(FileNotFoundError):
        registry.load_model(warehouse, "another forest")


def test_training_ignores_partitioning_excluded_columns_and_test_predictors(planted):
    is_test = inputs.in_split(inputs.TEST)
    altered_df = (
        inputs.with_hash_split(planted)
        .repartition(5)
        .withColumns(
            {
                "event_count": lit(0),
                "cohort_month": lit("1999-01"),
                "remove_count": when(is_test, 99).otherwise(col("remove_count")),
                "first_category": when(is_test, "only in test").otherwise(
                    col("first_category")
                ),
            }
        )
    )
    baseline_scores, altered_scores = (
        collect_multiset(
            train_and_score(df, SMALL_FOREST).where(~is_test),
            "session_id",
            "probability",
        )
        for df in (planted, altered_df)
    )
    assert baseline_scores == altered_scores


def test_training_handles_all_null_categorical_columns(planted):
    no_categories = planted.withColumns(
        dict.fromkeys(("first_category", "first_price_range"), expr("string(null)"))
    )
    assert encoding.feature_names(train(no_categories, SMALL_FOREST)) == list(
        NUMERIC_PREDICTORS
    )


def test_encoding_handles_high_cardinality_categories(spark):
    sessions = spark.range(100_500).select(
        col("id").cast("string").alias("session_id"),
        *(lit(1).alias(name) for name in NUMERIC_PREDICTORS),
        format_string("%06d", "id").alias("first_category"),
        lit("low").alias("first_price_range"),
        lit(inputs.TRAIN).alias("split"),
    )
    expected = [
        (100_511, "first_category_ohe_100499"),
        (100_512, "first_price_range_ohe_low"),
    ]
    long_df = encoding.encode_long_format(sessions).where(
        "session_id = '100499' AND slot >= 12"
    )
    assert sorted(values(long_df, "slot", "feature")) == expected
    encoded_df = encoding.fit_encoder(sessions).transform(sessions)
    assert encoded_df.schema["features"].metadata["ml_attr"]["num_attrs"] == 100_513


def train_and_score_forest(spark):
    sessions = make_df(
        spark, awkward.generate_cart_sessions(5000), CART_SESSIONS.schema
    )
    return sorted(
        values(train_and_score(sessions, SMALL_FOREST), "session_id", "probability")
    )


def forest_scores_on_one_core(folder):
    return train_and_score_forest(start_session(folder, "local[1]"))


def test_forest_is_deterministic_across_core_counts(spark, tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        single_core_future = pool.submit(forest_scores_on_one_core, tmp_path)
        assert train_and_score_forest(spark) == single_core_future.result()


def test_random_split_preserves_row_count(planted):
    split_counts = collect_multiset(inputs.with_random_split(planted), "split")
    assert split_counts.total() == 1500 and split_counts[inputs.TRAIN] == pytest.approx(
        1200, abs=60
    )


def test_first_cart_scores_depend_only_on_point_in_time_features(spark, awkward_dir):
    features = (
        first_cart_features(spark, awkward_dir)
        .select("session_id", *PREDICTORS)
        .toPandas()
    )
    scores_pdf = (
        queries.first_cart_model(spark, awkward_dir)
        .toPandas()
        .merge(features, how="outer", validate="1:1")
    )
    assert scores_pdf.probability.between(0, 1).all()
    assert (scores_pdf.groupby(list(PREDICTORS)).probability.nunique() == 1).all()


def test_first_cart_model_auc_is_within_expected_range(spark):
    test_pdf = (
        queries.first_cart_model(spark, sample_dir("sf0.1"))
        .where(inputs.in_split(inputs.TEST))
        .toPandas()
    )
    assert (
        len(test_pdf) >= 4000
        and 0.56 < pairwise_auc(test_pdf[LABEL], test_pdf.probability) < 0.75
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_calibrated_risks_match_mllib_isotonic_regression(spark, data_dir):
    levels = queries.calibrate_risk(spark, data_dir).toPandas().sort_values("level_no")
    scores = evaluation.filter_valid_scores(SCORED_SESSIONS.read(spark, data_dir))
    assert levels.groupby("modelo").sessions.sum().to_dict() == collect_multiset(
        scores, "modelo"
    )
    for name, group in levels.groupby("modelo"):
        model = IsotonicRegression(featuresCol="probability", labelCol=LABEL).fit(
            scores.where(col("modelo") == name)
        )
        assert (np.diff(group.calibrated_risk) > 0).all()
        for bounds in (group.min_probability, group.max_probability):
            assert [
                model.predict(probability) for probability in bounds
            ] == pytest.approx(list(group.calibrated_risk))
