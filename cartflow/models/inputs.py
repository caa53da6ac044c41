"""Training data preparation: missing value imputation, class weights and a reproducible train/test split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    conv,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnan,
    isnull,
    lit,
    rand,
    sha2,
    struct,
    substring,
    when,
)

from cartflow.operators.features import (
    CATEGORICAL_PREDICTORS,
    LABEL,
    NUMERIC_PREDICTORS,
)
from cartflow.runtime import create_literal_df, materialize

SEED = 42
TRAIN_SHARE = 0.8
TRAIN = "train"
TEST = "test"


def preview(features: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows by session id, as a deterministic preview."""
    return features.orderBy("session_id").limit(num_rows)


def is_missing(name: str) -> Column:
    """Return whether a numeric predictor is null or NaN."""
    return isnull(name) | isnan(name)


def zero_if_missing(name: str) -> Column:
    """Replace null and NaN values of a numeric predictor with 0."""
    return when(is_missing(name), 0).otherwise(col(name))


def class_balance(features: DataFrame) -> DataFrame:
    """Return each class's session count, its share, and the weight that gives it half of the total weight."""
    sessions = col("sessions")
    total_sessions = col("everything")
    class_counts = [
        struct(lit(label).alias(LABEL), count_if(col(LABEL) == label).alias("sessions"))
        for label in (0, 1)
    ]
    return (
        features.agg(
            array(*class_counts).alias("classes"), count("*").alias("everything")
        )
        .select(inline("classes"), total_sessions)
        .filter(sessions > 0)
        .select(
            LABEL,
            sessions,
            (sessions / total_sessions).alias("share"),
            (total_sessions / (2 * sessions)).alias("weight"),
        )
    )


def with_class_weights(features: DataFrame) -> DataFrame:
    """Add a ``weight`` column that balances the minority (converted) and majority (abandoned) classes."""
    weights = dict(class_balance(features).select(LABEL, "weight").collect())
    weight = when(col(LABEL) == 1, weights.get(1)).otherwise(weights.get(0))
    return features.withColumn("weight", weight.cast("double"))


def model_inputs(features: DataFrame) -> DataFrame:
    """Select the session id, label, fourteen predictors and class weight, imputing missing numeric values with 0."""
    return with_class_weights(features).select(
        "session_id",
        LABEL,
        *(zero_if_missing(name).alias(name) for name in NUMERIC_PREDICTORS),
        *CATEGORICAL_PREDICTORS,
        "weight",
    )


def session_hash(seed: int = SEED) -> Column:
    """Hash the seed and session id to a deterministic pseudorandom integer in [0, 2^32)."""
    digest = sha2(concat(lit(f"{seed}|"), "session_id"), 256)
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def with_hash_split(
    features: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a hash-based ``split`` column. Assignments are stable when the table layout changes or rows are added."""
    return features.withColumn(
        "split", _split_label(session_hash(seed) < train_share * 2**32)
    )


def with_random_split(
    features: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a randomly assigned ``split`` column, for rows without a stable id.

    The assignment depends on partitioning and row order, so it is materialized: a retried task could otherwise
    put a row in both splits.
    """
    return materialize(
        features.withColumn("split", _split_label(rand(seed) < train_share))
    )


def in_split(split_name: str) -> Column:
    """Return whether the row belongs to the given split, ``TRAIN`` or ``TEST``."""
    return col("split") == split_name


def training_rows(features: DataFrame) -> DataFrame:
    """Return the training split, with class weights computed over the full dataset."""
    return with_hash_split(with_class_weights(features)).filter(in_split(TRAIN))


def held_out_rows(features: DataFrame) -> DataFrame:
    """Return the test split."""
    return with_hash_split(features).filter(in_split(TEST))


def split_sizes(split_df: DataFrame) -> DataFrame:
    """Compute sessions, abandoned sessions, exact distinct users and abandonment rate, overall and per split."""
    split_names = create_literal_df(split_df.sparkSession, split=["all", TRAIN, TEST])
    return (
        split_df.select(
            explode(array(lit("all"), "split")).alias("split"), "user_id", LABEL
        )
        .unionByName(split_names, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            count(LABEL).alias("sessions"),
            count_if(col(LABEL) == 1).alias("abandoned"),
            count_distinct("user_id").alias("users"),
            avg(LABEL).alias("abandonment_rate"),
        )
    )


def _split_label(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(TEST)
