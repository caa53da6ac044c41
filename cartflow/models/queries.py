"""Predefined model queries. Each takes a SparkSession and the dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from cartflow.models import encoding, evaluation, explanations, inputs, profiles
from cartflow.models.calibration import fit_isotonic_calibration
from cartflow.models.classifiers import FOREST, LOGISTIC, train, train_and_score
from cartflow.operators.features import (
    first_cart_features,
    live_features,
    session_features,
)
from cartflow.operators.queries import valid_events
from cartflow.operators.sessions import roll_up_sessions
from cartflow.runtime import materialize
from cartflow.sources.datasets import CART_SESSIONS, SCORED_SESSIONS

# Data preparation and profiling


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of five cart sessions."""
    return inputs.preview(CART_SESSIONS.read(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count abandoned and converted cart sessions and compute their class weights."""
    return inputs.class_balance(CART_SESSIONS.read(spark, data_dir))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed predictors with class weights, excluding columns that leak the label."""
    return inputs.model_inputs(CART_SESSIONS.read(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart session's assignment in the 80/20 train/test split."""
    return inputs.with_hash_split(
        CART_SESSIONS.read(spark, data_dir).select("session_id", "label_abandonment")
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count, user count and abandonment rate of the full, training and test sets."""
    return inputs.split_sizes(
        inputs.with_hash_split(CART_SESSIONS.read(spark, data_dir))
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the value-to-index mapping for both categorical predictors."""
    return encoding.build_category_index(
        inputs.with_hash_split(CART_SESSIONS.read(spark, data_dir))
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's feature vector in long format, with named slots."""
    return encoding.encode_long_format(
        inputs.with_hash_split(CART_SESSIONS.read(spark, data_dir))
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing value count, class means and label correlation of each numeric predictor."""
    return profiles.predictor_profile(CART_SESSIONS.read(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure predictor drift between the training sessions and newly received sessions."""
    current_features = session_features(roll_up_sessions(valid_events(spark, data_dir)))
    return profiles.predictor_drift(
        CART_SESSIONS.read(spark, data_dir), current_features
    )


# Training


def train_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-weighted logistic baseline and score every cart session."""
    return train_and_score(CART_SESSIONS.read(spark, data_dir), LOGISTIC)


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-weighted random forest and score every cart session."""
    return train_and_score(CART_SESSIONS.read(spark, data_dir), FOREST)


def first_cart_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on point-in-time features as of the first cart event and score every cart session."""
    return train_and_score(
        materialize(first_cart_features(valid_events(spark, data_dir))), FOREST
    )


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by random forest feature importance."""
    return explanations.forest_importance(
        spark, train(CART_SESSIONS.read(spark, data_dir), FOREST)
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's signed coefficients, ranked by magnitude."""
    return explanations.logistic_coefficients(
        spark, train(CART_SESSIONS.read(spark, data_dir), LOGISTIC)
    )


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric predictor's abandonment odds ratio per standard deviation."""
    return explanations.odds_ratios(CART_SESSIONS.read(spark, data_dir))


# Evaluating stored scores


def auc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact areas under the ROC and precision-recall curves."""
    metrics = evaluation.evaluate(SCORED_SESSIONS.read(spark, data_dir))
    return metrics.select("modelo", "positives", "negatives", "auc_roc", "auc_pr")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1."""
    return evaluation.compute_confusion_metrics(SCORED_SESSIONS.read(spark, data_dir))


def confusion_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, normalized by its total prediction count."""
    return evaluation.confusion_shares(SCORED_SESSIONS.read(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all models on the six evaluation metrics."""
    metrics = evaluation.evaluate(SCORED_SESSIONS.read(spark, data_dir))
    return metrics.select("modelo", "scored_rows", *evaluation.METRICS)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the highest ROC AUC."""
    return evaluation.select_best_model(
        evaluation.evaluate(SCORED_SESSIONS.read(spark, data_dir))
    )


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly metrics and flag suspected label leakage."""
    return evaluation.check_leakage(SCORED_SESSIONS.read(spark, data_dir))


def calibrate_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibrated abandonment probability per model and score bin."""
    return fit_isotonic_calibration(SCORED_SESSIONS.read(spark, data_dir))
