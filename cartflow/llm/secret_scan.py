"""Incremental secret scanning across all file versions, deduplicated by content.

Each text is identified by its SHA-256 digest, the ``blob`` column. A scan cache records which rule versions have run
on each blob and the offsets they matched; it never stores the secrets themselves. A scan runs only the uncached
(blob, rule version) pairs, then joins the findings back to every path. Only built-in Spark SQL functions are used.
"""

import hashlib
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    length,
    lit,
    lower,
    map_from_arrays,
    posexplode_outer,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from cartflow.llm import corpus, spans
from cartflow.runtime import materialize
from cartflow.sources import files


class Rule(NamedTuple):
    """A detection rule that reports the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match whose capture ``group`` has fewer than ``min_length``
    characters is dropped, and its text is not searched again.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule definition, so that any edit invalidates its cached findings."""
        return int.from_bytes(
            hashlib.sha256(json.dumps(self).encode()).digest()[:8], signed=True
        )


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,32}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
)

_SCAN_CACHE_SCHEMA = "blob binary, rules array<bigint>, findings array<struct<rule: bigint, start: bigint, end: bigint>>"


class ScanCache:
    """An append-only Parquet table of completed scans at ``location``. Supports one writer at a time.

    Each row holds a blob, the rule versions run on it and all their findings. Because rows are self-contained, partial
    output from an interrupted scan stays valid, and the next scan processes the remainder.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        files.make_folder(spark, location)

    def entries(self) -> DataFrame:
        return self.spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(self.location)

    def scan(
        self,
        file_versions: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Scan each ``text`` for secrets. The ``path_cols`` identify a file version, e.g. by file and commit.

        Returns one row per input row, including duplicates, with the ``path`` struct, the hex-encoded ``blob`` and
        ``spans`` sorted by start offset and then by rule. Null text is treated as empty, null path values are treated
        as ordinary values, and other columns are ignored. Runtime is linear in text length and number of matches.
        """
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        rules = list(dict.fromkeys(rules))
        texts = file_versions.select(
            struct(*path_cols).alias("path"), corpus.null_to_empty("text").alias("text")
        )
        texts = texts.withColumns(
            {"blob": unhex(sha2("text", 256)), "place": xxhash64("path")}
        )
        blob_paths = materialize(texts.drop("text"))

        # Read each blob from only one of its paths, so that a heavily duplicated file does not become a hot key.
        pending_blobs = texts.join(
            corpus.prepare_lookup(self._pending(blob_paths, rules)), ["blob", "place"]
        )
        _scan_blobs(pending_blobs, rules).write.mode("append").parquet(self.location)

        return blob_paths.join(
            corpus.prepare_lookup(self._findings(rules)), "blob", "left"
        ).select(
            "path",
            lower(F.hex("blob")).alias("blob"),
            spans.sort_spans(col("spans"), [rule.kind for rule in rules]).alias(
                "spans"
            ),
        )

    def _pending(self, blob_paths: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return blobs that still need scanning, with their pending ``rules`` and one path hash (``place``) to read."""
        cached_rules = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("done"))
        )
        pending_rules = array_except(
            array(*map(_rule_version, rules)), coalesce("done", array())
        )
        return (
            blob_paths.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(cached_rules, "blob", "left")
            .select("blob", "place", pending_rules.alias("rules"))
            .filter(size("rules") > 0)
        )

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the cached ``spans`` per blob for the given rule versions, omitting blobs with no findings."""
        kind_by_version = map_from_arrays(
            array(*map(_rule_version, rules)), lit([rule.kind for rule in rules])
        )
        return (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn("kind", try_element_at(kind_by_version, "rule"))
            .filter(col("kind").isNotNull())
            .groupBy("blob")
            .agg(collect_set(struct("kind", "start", "end")).alias("spans"))
        )


def _rule_version(rule: Rule) -> Column:
    return lit(rule.version).cast("bigint")


def _scan_blobs(pending_blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run each blob's pending ``rules``. Offsets are computed as cumulative sums of match and gap lengths."""
    window = (
        Window.partitionBy("blob", "match.rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    finding = struct(
        "match.rule", (col("end") - col("match.length")).alias("start"), "end"
    )
    return (
        pending_blobs.select(
            "blob", "rules", concat(*map(_find_matches, rules)).alias("matches")
        )
        .dropDuplicates(["blob"])
        .select("blob", "rules", posexplode_outer("matches").alias("number", "match"))
        .withColumn("end", F.sum(col("match.gap") + col("match.length")).over(window))
        .groupBy("blob", "rules")
        .agg(collect_list(when(col("match.passes"), finding)).alias("findings"))
    )


def _find_matches(rule: Rule) -> Column:
    """Return a pending rule's matches, each with its length, preceding gap and whether it meets ``min_length``."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("checked"),
    )
    matches = transform(
        F.filter(parts, lambda part: part.whole.isNotNull()),
        lambda part: struct(
            _rule_version(rule).alias("rule"),
            length(part.gap).alias("gap"),
            length(part.whole).alias("length"),
            (length(part.checked) >= rule.min_length).alias("passes"),
        ),
    )
    return when(
        array_contains("rules", _rule_version(rule)) & rlike("text", pattern), matches
    ).otherwise(array())
