"""Parse raw string columns into typed values. Malformed input yields null and never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    octet_length,
    regexp_replace,
    substring,
    timestamp_seconds,
    trim,
    try_to_timestamp,
    when,
)

# Raw timestamp format, price data type, and placeholder for a missing brand or category.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss z"
PRICE_TYPE = "decimal(18,2)"
UNKNOWN = "unknown"

_HUGE_EXPONENT_PATTERN = r"(?<=[eE][+-]?)0*[1-9][0-9]{4,}"


def parse_time(col_name: str) -> Column:
    """Parse a timestamp with second precision. The input must include a time zone or offset.

    Pattern-based parsing would be the most expensive cleaning step. Nearly all timestamps are in UTC, so
    those take a fast path using a cast, which gives the same result in less than half the time.
    """
    text = trim(col_name)
    naive_ts = _byte_substring(text, 1, len("yyyy-MM-dd HH:mm:ss")).try_cast(
        "timestamp_ntz"
    )
    since_epoch = naive_ts - lit("1970-01-01").cast("timestamp_ntz")
    utc_ts = timestamp_seconds(since_epoch.cast("bigint"))
    # The pattern also accepts signed years of any length, and raises if they overflow the timestamp range.
    fallback_ts = when(
        _has_four_digit_year(text), try_to_timestamp(text, lit(EVENT_TIME_FORMAT))
    )
    return when(_has_utc_layout(text), utc_ts).otherwise(fallback_ts)


def parse_id(col_name: str) -> Column:
    """Parse a 64-bit integer: ``007`` becomes 7, while ``12.0`` and ``1e3`` become null."""
    return when(_is_printable(col(col_name)), col(col_name).try_cast("bigint"))


def parse_price(col_name: str) -> Column:
    """Parse a decimal amount, rounded to cents.

    Even ``try_cast`` hangs or fails on an exponent such as ``1e-2147483647``, so exponents are
    clamped to four digits first. Such amounts still round to zero or overflow, as they would unclamped.
    """
    text = col(col_name)
    has_exponent = text.contains("e") | text.contains("E")
    sanitized = when(
        has_exponent, regexp_replace(text, _HUGE_EXPONENT_PATTERN, "9999")
    ).otherwise(text)
    return when(_is_printable(text), sanitized.try_cast(PRICE_TYPE))


def parse_keyword(col_name: str) -> Column:
    """Normalize a keyword by trimming and lowercasing it."""
    return lower(trim(col_name))


def parse_label(col_name: str) -> Column:
    """Normalize a grouping label, mapping null or blank values to ``UNKNOWN`` so reports name that group."""
    return when(trim(col_name) != "", parse_keyword(col_name)).otherwise(UNKNOWN)


def parse_token(col_name: str) -> Column:
    """Trim a case-sensitive token, returning null if it is blank."""
    return when(trim(col_name) != "", trim(col_name))


def _is_printable(text: Column) -> Column:
    """Reject control characters that a numeric cast would ignore. Most values have digits at both ends and skip the regex."""
    has_digit_ends = text.between("0", ":") & _byte_substring(text, -1).between(
        "0", "9"
    )
    return has_digit_ends | ~text.rlike(r"[^\s!-~]")


def _has_utc_layout(text: Column) -> Column:
    """Check the UTC format by position, rejecting what only a cast accepts: short fields, ``T`` and fractions."""
    return (
        (octet_length(text) == len("yyyy-MM-dd HH:mm:ss UTC"))
        & text.endswith(" UTC")
        & _has_four_digit_year(text)
        & (_byte_substring(text, 11) == " ")
        & (_byte_substring(text, 17) == ":")
        & _byte_substring(text, 19).between("0", "9")
    )


def _has_four_digit_year(text: Column) -> Column:
    return _byte_substring(text, 5) == "-"


def _byte_substring(text: Column, position: int, length: int = 1) -> Column:
    """Extract a substring by byte position, avoiding the cost of counting characters."""
    return substring(text.cast("binary"), position, length).cast("string")
