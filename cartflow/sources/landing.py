"""Read raw CSV event files, each with a header row, from the landing directory without cleaning them.

Fields are mapped by position and kept as strings. Short lines are padded with nulls, extra fields are dropped,
and lines containing only spaces are skipped, so malformed lines never fail a load. Spark ignores files whose
name starts with ``_`` or ``.``; upload under such a name and rename the file when it is complete. The readers
warn about these hidden files.

Files are read as text because Spark's CSV source fails on lines with too many fields and drops tab-only lines.
"""

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    current_timestamp,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    url_decode,
    when,
    xxhash64,
)

from cartflow.sources import files

# The fields of an event file, in file order.
EVENT_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)
EVENT_SCHEMA = ", ".join(f"{field} string" for field in EVENT_FIELDS)

# Matches a quoted or unquoted field and its trailing comma. Quotes within a quoted field are escaped by doubling.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Cap the micro-batch size when processing a backlog. Also raise maxFileAge: by default Spark skips new
# files modified more than a week before the newest one, which would drop late-arriving files.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": str(256 * 1024**3), "maxFileAge": "36500d"}


def read_landed_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all event files in the landing directory and add lineage columns."""
    _warn_of_hidden_files(spark, landing_dir)
    return _parse_events(spark.read.text(landing_dir, recursiveFileLookup=True))


def stream_landed_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream new event files from the landing directory and add lineage columns. Each file is read only once."""
    _warn_of_hidden_files(spark, landing_dir)
    return _parse_events(
        spark.readStream.options(**FILE_STREAM_OPTIONS).text(
            landing_dir, recursiveFileLookup=True
        )
    )


def _warn_of_hidden_files(spark: SparkSession, directory: str) -> None:
    hidden_files = [
        name
        for name in files.list_names(spark, directory, "[_.]*")
        if not name.endswith(("_SUCCESS", ".crc"))
    ]
    if hidden_files:
        warnings.warn(
            f"Not loaded from {directory} until they are renamed: {', '.join(hidden_files)}",
            stacklevel=3,
        )


def _parse_events(lines_df: DataFrame) -> DataFrame:
    lineage_columns = {
        "source_file": _decode_file_name("_metadata.file_name"),
        "source_file_path": _decode_file_name("_metadata.file_path"),
        "source_file_size": col("_metadata.file_size"),
        "source_file_modification_time": col("_metadata.file_modification_time"),
        "processing_timestamp": current_timestamp(),
    }
    fields = [
        nullif(get("fields", index), lit("")).alias(name)
        for index, name in enumerate(EVENT_FIELDS)
    ]
    return (
        lines_df.filter(trim("value") != "")
        .filter(~_is_header())
        .withColumns({"fields": _split_csv_line(col("value")), **lineage_columns})
        .select(*fields, *lineage_columns)
    )


def _is_header() -> Column:
    """Flag the first line of each file. No SQL function exposes this, so a UDF compares consecutive path hashes."""

    @arrow_udf("boolean")
    def is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = np.zeros(1, np.int64)
        for batch in batches:
            hashes = np.concatenate([hashes[-1:], batch.to_numpy()])
            yield pa.array((hashes[1:] != hashes[:-1]) & (hashes[1:] != 0))

    path_hash = when(
        col("_metadata.file_block_start") == 0, xxhash64("_metadata.file_path")
    ).otherwise(0)
    return is_first_line.asNondeterministic()(path_hash)


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into its leading fields and unquote them."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    quoted_fields = F.slice(
        regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1),
        1,
        len(EVENT_FIELDS),
    )
    plain_fields = split(line, ",", len(EVENT_FIELDS) + 1)
    return when(line.contains('"'), transform(quoted_fields, unquote_field)).otherwise(
        plain_fields
    )


def _decode_file_name(column_name: str) -> Column:
    """Percent-decode a file name or path. Spark reports URIs, where ``%20`` is a space but ``+`` is literal."""
    uri = col(column_name)
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)
