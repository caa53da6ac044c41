"""Column expressions for span arrays. A span has a ``kind``, and a ``start`` and exclusive ``end`` in code points."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, then by the position of their kind in ``kinds``. Null becomes an empty array."""
    kind_order = lit(list(kinds))
    keyed_spans = transform(
        coalesce(spans, array()),
        lambda span: struct(
            span.start, array_position(kind_order, span.kind), span.alias("span")
        ),
    )
    sorted_spans = transform(
        sort_array(keyed_spans)["span"],
        lambda span: struct(span.kind, span.start, span.end),
    )
    return sorted_spans.cast(SPANS_TYPE)


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return an ``n_<kind>`` count per base kind, a base-span digest for comparing scans, and all spans as a string."""
    return [
        *(
            size(filter_by_kind(spans, [kind])).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(spans, base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
