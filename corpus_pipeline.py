"""Training corpus pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from cartflow.llm import mixing, pieces
from cartflow.llm.corpus import DOCUMENTS, LABELS, materialize_parquet
from cartflow.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from cartflow.llm.minhash import MinHash, drop_near_duplicates
from cartflow.llm.queries import plan_standard_curriculum
from cartflow.llm.toxicity import drop_toxic, train_toxicity
from cartflow.runtime import new_shared_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    labels = LABELS.read(spark, sf_dir).withColumnRenamed("toxic", "label")
    return drop_toxic(docs, train_toxicity(DOCUMENTS.read(spark, sf_dir), labels))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest ID."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_shared_path(spark, "digests")), batch="documents"
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.8 on five-word shingles) and keep each cluster's smallest ID."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the standard source mix in training order, with each document sampled zero, one or two times."""
    return mixing.apply_curriculum(
        docs, plan_standard_curriculum(docs), position_column=None
    )


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token IDs and add the training ``sequence``. Repeated documents get independent BPE dropout."""
    sequenced = mixing.with_sequence(docs)
    return pieces.encode_documents(
        sequenced,
        pieces.load_vocabulary(),
        dropout=0.1,
        key=struct("doc_id", "sequence"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is retained as Parquet in shared storage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    output_dir = new_shared_path(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
