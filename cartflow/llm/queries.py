"""Predefined corpus jobs. Each processes a full dataset defined in ``corpus.py``, read from a data directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, asc_nulls_last, col, crc32

from cartflow.llm import mixing, pieces, pii, secret_scan, spans, vector_search
from cartflow.llm.corpus import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from cartflow.llm.exact_dedup import DigestIndex
from cartflow.llm.minhash import MinHash, near_duplicate_groups
from cartflow.llm.ngram_classifier import NgramClassifier
from cartflow.llm.quality import train_quality
from cartflow.llm.toxicity import train_toxicity
from cartflow.llm.url_filter import UrlRule, classify_urls
from cartflow.runtime import new_shared_path

# Source weights at the start, middle and end of training. They average 5, 2 and 1, and the gaps narrow over time.
SOURCE_SCHEDULES = ((7, 5, 3), (2, 2, 2), (0.5, 1, 1.5))

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def plan_standard_curriculum(docs: DataFrame) -> DataFrame:
    """Plan a data mix from ``SOURCE_SCHEDULES`` with a budget of 150% of all words and at most 2 epochs per source."""
    return mixing.plan_curriculum(
        docs,
        mixing.assign_schedules_round_robin(docs, SOURCE_SCHEDULES),
        budget=1.5,
        max_epochs=2,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on two-word shingles."""
    minhash = MinHash(shingle_words=2, threshold=0.8)
    return near_duplicate_groups(DOCUMENTS.read(spark, data_dir), minhash).drop(
        "row_key"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, ordered by first position in training."""
    plan = plan_standard_curriculum(DOCUMENTS.read(spark, data_dir))
    first = array_min("positions").alias("first_position")
    last = array_max("positions").alias("last_position")
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", first, last
    )
    return report.orderBy(asc_nulls_last("first_position"), "doc_id")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets with a new scan cache and summarize the spans found in each document."""
    findings = secret_scan.ScanCache(spark, new_shared_path(spark, "ledger")).scan(
        DOCUMENTS.read(spark, data_dir)
    )
    return findings.select(
        "path.doc_id",
        *spans.summary(findings.spans, [rule.kind for rule in secret_scan.BASE_RULES])
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents into a new digest index and map each to the canonical document with identical text."""
    index = DigestIndex(spark, new_shared_path(spark, "digests"))
    return index.add(DOCUMENTS.read(spark, data_dir), batch="documents").drop("row_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a model trained on the pages that match a rule."""
    return classify_urls(PAGES.read(spark, data_dir), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th embedding by inner product, after quantizing in steps of 1/64."""
    vectors = EMBEDDINGS.read(spark, data_dir).withColumn(
        "embedding", vector_search.quantize("embedding", 64)
    )
    return vector_search.top_inner_products(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs with 10% BPE dropout, and report whether the text round-trips."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return pieces.encode_documents(docs, pieces.load_vocabulary(), dropout=0.1)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII and summarize the spans found in each document."""
    findings = pii.detect_pii(DOCUMENTS.read(spark, data_dir))
    return findings.select("doc_id", *spans.summary(findings.spans, pii.BASE_KINDS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One fold in five is excluded from training and flagged ``held_out``."""
    return _train_and_score(
        spark, data_dir, "toxic", train_toxicity, held_out=_fold_id(5) == 0
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. One fold in three is excluded from training and flagged ``held_out``."""
    return _train_and_score(
        spark, data_dir, "quality", train_quality, held_out=_fold_id(3) == 1
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    label: str,
    train: Callable[..., NgramClassifier],
    held_out: Column,
) -> DataFrame:
    docs = DOCUMENTS.read(spark, data_dir)
    model = train(
        docs,
        LABELS.read(spark, data_dir)
        .filter(~held_out)
        .withColumnRenamed(label, "label"),
    )
    scored_docs = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= 0.5).cast("int"))
