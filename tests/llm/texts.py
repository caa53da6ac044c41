"""Helpers for building synthetic test documents."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartflow.llm.corpus import DOCUMENTS
from tests.support import make_df, sample_dir, values

_VOCABULARY_RNG = random.Random(0)
VOCABULARY = [
    "".join(
        _VOCABULARY_RNG.choices(string.ascii_lowercase, k=_VOCABULARY_RNG.randint(2, 8))
    )
    for _ in range(2000)
]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def make_df_from_tuples(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples. The DDL schema must not contain commas inside a type."""
    column_names = [column.split()[0] for column in schema.split(",")]
    return make_df(spark, [dict(zip(column_names, row)) for row in rows], schema)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return make_df_from_tuples(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with the operator's own, plus one whose name needs quoting."""
    return df.select(
        "*", *(lit("decoy").alias(name) for name in (*column_names, "a.b"))
    )


def load_sample_texts(spark: SparkSession) -> dict[int, str]:
    return dict(values(DOCUMENTS.read(spark, sample_dir("sf0.01")), "doc_id", "text"))


def span_text(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
