"""Feature vector encoding: the numeric predictors, followed by a one-hot slot per category value seen in training."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cartflow.models.inputs import TEST, TRAIN, zero_if_missing, in_split
from cartflow.operators.features import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS
from cartflow.operators.skew import broadcast_if_small, aggregate_preceding_rows, total
from cartflow.runtime import create_literal_df

_FILLED, _ONE_HOT = "_filled", "_ohe_"


def build_category_index(split_df: DataFrame) -> DataFrame:
    """Index each categorical predictor's values by descending training frequency, with train and test row counts.

    The last index has a null value and is the catch-all for nulls and values unseen in training.
    """
    count_cols = ("train_rows", "test_rows")
    catch_all = create_literal_df(
        split_df.sparkSession, column_name=CATEGORICAL_PREDICTORS
    )
    value_counts = (
        split_df.unpivot(
            "split", list(CATEGORICAL_PREDICTORS), "column_name", "category_value"
        )
        .groupBy("column_name", "category_value")
        .agg(
            count_if(in_split(TRAIN)).alias("train_rows"),
            count_if(in_split(TEST)).alias("test_rows"),
        )
        .withColumn(
            "category_value", when(col("train_rows") > 0, col("category_value"))
        )
        .unionByName(catch_all, allowMissingColumns=True)
        .groupBy("column_name", "category_value")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .fillna(0)
    )
    indexed = aggregate_preceding_rows(
        value_counts,
        keys=["column_name"],
        order=[isnull("category_value"), *_frequency_order()],
        idx=total(lit(1)),
    )
    return indexed.select(
        "column_name", col("idx").cast("int"), "category_value", *count_cols
    )


def fit_encoder(
    train_df: DataFrame, numeric_cols: Sequence[str] = NUMERIC_PREDICTORS
) -> PipelineModel:
    """Fit the pipeline stages that add the ``features`` vector.

    The stages impute missing numeric values with 0 and encode null or unseen categories as all zeros, so a saved
    model can score any feature table without preprocessing. The category values are stored in the model.
    """
    slots = _category_slots(train_df)
    # Index values by their slot names, because MLlib rejects an empty string as a category.
    select_exprs = [
        f"coalesce(nanvl(double({name}), 0), 0) AS {name}{_FILLED}"
        for name in numeric_cols
    ]
    select_exprs += [
        f"concat('{_slot_name(column, '')}', {column}) AS {column}_slot"
        for column in slots
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__")
    ]

    for column, names in slots.items():
        stages.append(
            StringIndexerModel.from_labels(
                names, f"{column}_slot", f"{column}_idx", handleInvalid="keep"
            )
        )
    one_hot_cols = [f"{column}_ohe" for column in slots]
    if one_hot_cols:
        stages.append(
            OneHotEncoder(
                inputCols=[f"{column}_idx" for column in slots], outputCols=one_hot_cols
            )
        )
    stages.append(
        VectorAssembler(
            inputCols=[name + _FILLED for name in numeric_cols] + one_hot_cols,
            outputCol="features",
        )
    )
    return Pipeline(stages=stages).fit(train_df)


def feature_names(model: PipelineModel) -> list[str]:
    """Return the feature names, in vector order, of an encoder or a model that starts with one."""
    indexers = [
        stage for stage in model.stages if isinstance(stage, StringIndexerModel)
    ]
    return _numeric_names(model) + [
        name for indexer in indexers for name in indexer.labels
    ]


def encode_long_format(split_df: DataFrame) -> DataFrame:
    """Encode each session as ``fit_encoder`` would, in long format with one row per named vector slot.

    One-hot slots equal to 0 are omitted. Category indices are looked up with a join, so cardinality is unlimited.
    """
    category_index = broadcast_if_small(
        build_category_index(split_df)
        .select("column_name", "category_value", "idx")
        .dropna()
    )
    cardinalities = dict(category_index.groupBy("column_name").count().collect())
    offsets = accumulate(
        (cardinalities.get(column, 0) for column in CATEGORICAL_PREDICTORS),
        initial=len(NUMERIC_PREDICTORS),
    )
    slot_offset = coalesce(
        *(
            when(col("column_name") == name, offset)
            for name, offset in zip(CATEGORICAL_PREDICTORS, offsets)
        )
    )

    numeric_slots = [
        struct(
            lit(slot).alias("slot"),
            lit(name).alias("feature"),
            zero_if_missing(name).cast("double").alias("value"),
        )
        for slot, name in enumerate(NUMERIC_PREDICTORS)
    ]
    categorical_slots = (
        split_df.unpivot(
            "session_id", list(CATEGORICAL_PREDICTORS), "column_name", "category_value"
        )
        .join(category_index, ["column_name", "category_value"])
        .select(
            "session_id",
            slot_offset + col("idx"),
            concat_ws(_ONE_HOT, "column_name", "category_value"),
            lit(1.0),
        )
    )
    slots = split_df.select("session_id", inline(array(*numeric_slots))).union(
        categorical_slots
    )
    return slots.withColumnRenamed("value", "feature_value")


def _category_slots(train_df: DataFrame) -> dict[str, list[str]]:
    """Return the slot names, in index order, of each categorical predictor with at least one non-null value."""
    value_counts = (
        train_df.unpivot(
            [], list(CATEGORICAL_PREDICTORS), "column_name", "category_value"
        )
        .dropna()
        .groupBy("column_name", "category_value")
        .agg(count("*").alias("train_rows"))
        .orderBy("column_name", *_frequency_order())
        .collect()
    )
    slots: dict[str, list[str]] = {}
    for column, value, _ in value_counts:
        slots.setdefault(column, []).append(_slot_name(column, value))
    return slots


def _numeric_names(model: PipelineModel) -> list[str]:
    assembler = next(
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    )
    return [
        name.removesuffix(_FILLED)
        for name in assembler.getInputCols()
        if name.endswith(_FILLED)
    ]


def _frequency_order() -> list[Column]:
    return [desc("train_rows"), asc("category_value")]


def _slot_name(column: str, value: str) -> str:
    return f"{column}{_ONE_HOT}{value}"
