"""Near-duplicate detection with MinHash LSH, verified by exact Jaccard similarity of word shingles.

1. Sketch every text in one pass. Documents with identical shingle sets collapse into one node.
2. Split signatures into bands. Nodes that match on a band share a bucket.
3. Within each bucket, link nodes whose full signatures are similar enough. The components are *candidate groups*.
4. Within each candidate group, link nodes whose shingle sets meet the threshold. Only candidates' texts are shuffled.
5. The connected components of those links are the near-duplicate groups.

Steps 3 and 4 use ``group_links.py``, which neither caps group size nor collects an entire group in one place.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from cartflow.llm import corpus
from cartflow.llm.group_links import link_groups
from cartflow.llm.hashing import distinct, ngram_hashes, chunk_text, word_hashes
from cartflow.llm.stars import star_components
from cartflow.runtime import materialize

# A block holds BLOCK_SIZE signatures, or as many texts of up to _SHINGLES_PER_UNIT shingles (fewer if they are longer).
BLOCK_SIZE, _SHINGLES_PER_UNIT = 1024, 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters, with the sketching and comparison functions that use them.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. With the defaults,
    the probability that a pair shares no band is 5e-6 at the threshold and below 1e-13 at a similarity of 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_width: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_width) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all counts at least 1."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles. A text with too few words is one shingle."""
        shingle_hashes, fallback_hashes = [], []
        for chunk in chunk_text(text, overlap=self.shingle_words - 1):
            hashes_by_length = ngram_hashes(
                word_hashes(chunk.lower()), self.shingle_words
            )
            shingle_hashes.append(hashes_by_length[-1])
            fallback_hashes = [
                hashes for hashes in hashes_by_length if len(hashes) == 1
            ]
        return distinct(
            shingle_hashes if any(map(len, shingle_hashes)) else fallback_hashes,
            np.uint64,
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, 128-bit shingle set digest and MinHash signature.

        The hash functions come from the universal family ``(a * x + b) mod 2^64 div 2^32``. A signature stores only the
        low byte of each minimum, so different minima collide with probability 1/256.
        """
        shape = (2, self.bands * self.band_width)
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            2**64, size=shape, dtype=np.uint64
        )
        sizes, digests, signatures = [], [], []
        for text in texts:
            shingles = self.shingles(text.as_py())
            keys = (shingles >> 32)[:, None]
            minima = ~np.zeros_like(multipliers)
            for start in range(0, len(keys), 256):
                hashes = keys[start : start + 256] * multipliers
                hashes += offsets
                np.minimum(minima, hashes.min(axis=0), out=minima)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            signatures.append((minima >> 32).astype(np.uint8).tobytes())
        columns = [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(signatures, pa.binary()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    def compare_signatures(
        self, signatures: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate for pairs whose match rate is at most five standard deviations below the threshold."""
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )
        expected_matches = self.threshold * matrix.shape[1]
        min_matches = expected_matches - 5 * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda i, others: (matrix.take(others, axis=0) == matrix[i]).sum(
                axis=1, dtype=np.uint32
            )
            >= min_matches
        )

    def compare_texts(
        self, texts: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an exact Jaccard threshold predicate, using bitsets with one bit per shared shingle."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        all_shingles = np.sort(np.concatenate(shingle_sets))
        shared = distinct(
            [
                all_shingles[1:][all_shingles[1:] == all_shingles[:-1]],
                all_shingles[-1:],
            ],
            np.uint64,
        )

        def to_bitset(shingles: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(shared, shingles)
            mask = np.zeros(math.ceil(len(shared) / 64) * 64, bool)
            mask[indices[shared[indices] == shingles]] = True
            return np.packbits(mask).view(np.uint64)

        bitsets = np.array([to_bitset(shingles) for shingles in shingle_sets])
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )

        def is_similar(i: int, others: np.ndarray) -> np.ndarray:
            cols = np.flatnonzero(bitsets[i])
            overlap = np.bitwise_count(
                bitsets[np.ix_(others, cols)] & bitsets[i, cols]
            ).sum(axis=1, dtype=np.int64)
            return denominator * overlap >= numerator * (
                sizes[i] + sizes[others] - overlap
            )

        return is_similar


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Texts are split on ASCII whitespace and A-Z is lowercased. Returns one row per input row with ``doc_id``,
    ``n_shingles``, ``component_id`` (the group's smallest id), ``kept`` (whether the row represents its group) and
    ``row_key``. Null texts and texts without words are never linked. Null ids sort last, and if different texts share
    a group's smallest id, only one is kept. Other columns are ignored. ``block_size`` controls memory per task and
    does not affect the result.
    """
    sketch = arrow_udf(
        minhash.sketch, "n_shingles bigint, digest binary, signature binary"
    )
    texts = docs.select(
        corpus.row_key(docs).alias("row_key"),
        corpus.null_to_empty("text").cast("binary").alias("payload"),
    )
    sort_key = struct(col("row_key.doc_id").isNull().alias("has_no_id"), "row_key")

    with corpus.scratch_tables(docs.sparkSession, "minhash") as store:
        sketches = store(
            texts.select("row_key", sketch("payload").alias("sketch")).select(
                "row_key", "sketch.*"
            )
        )
        nodes = store(
            sketches.filter(col("n_shingles") > 0)
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        buckets = nodes.select(
            "node", explode(_band_keys(minhash)).alias("group"), lit(1).alias("weight")
        )
        signatures = nodes.select("node", col("signature").alias("payload"))
        groups = star_components(
            link_groups(
                buckets, signatures, minhash.compare_signatures, block_size, store
            ),
            store,
        )

        weight = ceil(col("n_shingles") / _SHINGLES_PER_UNIT).alias("weight")
        lookup = groups.join(nodes, "node").select(
            "node", col("component").alias("group"), weight, "first.row_key"
        )
        candidates = store(
            texts.join(corpus.prepare_lookup(lookup), "row_key")
            .drop("row_key")
            .dropDuplicates(["node"])
        )
        members = candidates.drop("payload")
        payloads = candidates.select("node", "payload")
        verified = star_components(
            link_groups(members, payloads, minhash.compare_texts, block_size, store),
            store,
        )

        kept_key = coalesce("keeper", "row_key")
        group_columns = [
            kept_key["doc_id"].alias("component_id"),
            (kept_key == col("row_key")).alias("kept"),
        ]
        joined = sketches.join(
            corpus.prepare_lookup(_select_representatives(nodes, verified, store)),
            "digest",
            "left",
        )
        return materialize(
            joined.select("row_key.doc_id", "n_shingles", *group_columns, "row_key")
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``near_duplicate_groups``."""
    return corpus.filter_kept_documents(docs, near_duplicate_groups(docs, minhash))


def _band_keys(minhash: MinHash) -> Column:
    def hash_band(band: Column) -> Column:
        return xxhash64(
            band,
            substring("signature", band * minhash.band_width + 1, minhash.band_width),
        )

    return transform(sequence(lit(0), lit(minhash.bands - 1)), hash_band)


def _select_representatives(
    nodes: DataFrame, components: DataFrame, store: corpus.Materializer
) -> DataFrame:
    """Map each ``digest`` in a multi-row group to the key of the group's representative row."""
    duplicates = store(
        nodes.join(components, "node", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select("digest", "first", coalesce("component", "node").alias("component"))
    )
    representatives = store(
        duplicates.groupBy("component").agg(F.min("first")["row_key"].alias("keeper"))
    )
    return duplicates.join(representatives, "component").select("digest", "keeper")
