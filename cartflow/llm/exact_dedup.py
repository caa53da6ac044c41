"""Incremental exact deduplication of a corpus against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest. The distinct digests of each batch are sort-merge joined
with the index bucket by bucket, and the new ones are appended. Neither the index nor any text is shuffled.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, sha2, unhex

from cartflow.llm import corpus
from cartflow.runtime import create_literal_df, materialize
from cartflow.sources import files


class DigestIndex:
    """Persistent index mapping the SHA-256 of every text seen so far to its canonical row and source batch.

    Opens the index at ``location``, or creates it with ``buckets`` buckets (by default one per shuffle partition).
    An existing index keeps its original bucket count. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        location = files.qualify_path(spark, location)
        self.table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        self.buckets = self._settle_buckets(
            f"{location}/layout", buckets or corpus.shuffle_partitions(spark)
        )
        files.make_folder(spark, f"{location}/entries")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table}
                (digest binary, keeper struct<doc_id: bigint, text_hash: bigint>, batch string) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :folder""",
            {"folder": f"{location}/entries"},
        )

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Index a batch of documents and map each row to its canonical row.

        Matching is case-insensitive for A-Z only, and null equals the empty string. Rows indexed by earlier batches
        take precedence. Among new duplicates the largest id is kept, with null ids ranked lowest.
        Re-adding a batch under the same name, such as on a retry, is idempotent and returns the same result.

        Returns one row per input row, including duplicates: ``doc_id``, ``keep_id``, ``group_size`` (the number of
        matching texts in this batch), ``kept``, ``text_sha256`` and ``row_key``. Other input columns are ignored.
        """
        digest = unhex(sha2(corpus.ascii_lower(corpus.null_to_empty("text")), 256))
        hashed_docs = materialize(
            docs.select(corpus.row_key(docs).alias("row_key"), digest.alias("digest"))
        )
        groups = materialize(
            hashed_docs.groupBy("digest").agg(
                F.max("row_key").alias("keeper"), count("*").alias("copies")
            )
        )
        self.unseen(groups).select("digest", "keeper", lit(batch)).write.insertInto(
            self.table
        )

        is_new = col("batch") == batch
        duplicate_groups = corpus.prepare_lookup(
            groups.drop("keeper")
            .repartition(self.buckets, "digest")
            .join(self.entries().hint("merge"), "digest")
            .filter((col("copies") > 1) | ~is_new)
            .select("digest", "keeper", "copies", is_new.alias("is_new"))
        )
        canonical_key = coalesce("keeper", "row_key")
        return hashed_docs.join(duplicate_groups, "digest", "left").select(
            "row_key.doc_id",
            canonical_key["doc_id"].alias("keep_id"),
            coalesce("copies", lit(1)).alias("group_size"),
            (coalesce("is_new", lit(True)) & (canonical_key == col("row_key"))).alias(
                "kept"
            ),
            lower(F.hex("digest")).alias("text_sha256"),
            "row_key",
        )

    def _settle_buckets(self, layout_path: str, requested_buckets: int) -> int:
        files.make_folder(self.spark, layout_path)
        stored_layout = (
            self.spark.read.schema("buckets bigint").parquet(layout_path).first()
        )
        if stored_layout is None:
            create_literal_df(self.spark, buckets=[requested_buckets]).write.mode(
                "append"
            ).parquet(layout_path)
        return requested_buckets if stored_layout is None else stored_layout.buckets


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Deduplicate within the batch and against other indexed batches, keeping all columns; see ``DigestIndex.add``."""
    return corpus.filter_kept_documents(docs, index.add(docs, batch))
