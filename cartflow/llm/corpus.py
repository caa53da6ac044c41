"""Shared utilities for the corpus operators: datasets, text expressions, row keys and intermediate tables."""

import itertools
import re
import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from cartflow.operators.skew import broadcast_if_small
from cartflow.runtime import materialize_and_aggregate
from cartflow.sources.datasets import Dataset
from cartflow.sources.files import temporary_folder

DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Dataset("labels", "doc_id bigint, quality int, toxic int")
PAGES = Dataset("pages", "page_id bigint, url string, html string")
EMBEDDINGS = Dataset("embeddings", "vec_id bigint, embedding array<float>")

# Words are delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Materializer = Callable[[DataFrame], DataFrame]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Make text safe to decode in Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses the built-in ``lower``, which is many times faster."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def row_key(docs: DataFrame) -> Column:
    """Build a compact composite key (id, text hash) that distinguishes documents with null or duplicate ids."""
    return struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number between 0 and 1."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if it fits the session's broadcast threshold.

    Broadcasting avoids shuffling the other side. Above the threshold, Spark can split skewed partitions instead.
    """
    threshold = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    )
    size, unit = re.match(r"(-?\d+)([kmgt]?)", threshold).groups()
    return broadcast_if_small(
        df, int(size) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
    )


def sample_by_hash(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by the hash of ``key``. Only about twice as many are sorted."""
    df, total = materialize_and_aggregate(df, count("*"))
    return (
        df.filter(uniform_hash(key) * total <= 2 * num_rows + 100)
        .orderBy(xxhash64(key), key)
        .limit(num_rows)
    )


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back, truncating its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a materializer backed by shared storage. Its output survives executor loss and is deleted on exit."""
    with temporary_folder(spark, purpose) as temp_dir:
        table_ids = itertools.count()
        yield lambda df: materialize_parquet(df, f"{temp_dir}/{next(table_ids)}")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the deduplicated rows of ``docs`` whose ``row_key`` is marked ``kept``, preserving all columns."""
    flagged_keys = prepare_lookup(
        decisions.groupBy("row_key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("copies"))
        .filter(~col("kept") | (col("copies") > 1))
        .drop("copies")
    )
    join_cond = row_key(docs) == flagged_keys["row_key"]
    deduped = docs.join(
        flagged_keys, join_cond & flagged_keys["kept"], "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return docs.join(flagged_keys, join_cond, "left_anti").union(deduped)
