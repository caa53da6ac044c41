"""Warehouse tables stored as Parquet under one root location and registered in the Spark catalog."""

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartflow.runtime import map_concurrently, new_shared_path, unsorted_writes
from cartflow.sources import files
from cartflow.sources.journal import Journal
from cartflow.sources.landing import FILE_STREAM_OPTIONS
from cartflow.sources.tables import Table

# Placeholder for the catalog schema in persisted queries, since a later session may use a different schema.
_SCHEMA_PLACEHOLDER = "<schema>."

# Hex IDs make up most of the stored data. Zstandard halves their size, which Snappy cannot.
_COMPRESSION = "zstd"


class Warehouse:
    """Manage the tables, streaming checkpoints and models under one root location.

    All durable state is stored in files. Tables are registered in the catalog on first use, so a new
    session can resume from the previous one, with or without a metastore. The catalog schema name
    is derived from the location unless ``schema`` is given.

    Files are never overwritten or deleted. Each replacement is written to a new directory and committed
    by a single entry in the table's journal. A directory or schema already used for anything else is rejected.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str | None = None):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.schema = schema or f"cartflow_{_digest(self.location)}"
        self._declared: dict[str, tuple[int, list[str]]] = {}
        self._claim_location()
        self._claim_schema()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_shared_path(spark, "warehouse"))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows. The result is empty if the table has never been written."""
        return self.spark.table(self.refresh(table)).select(*table.columns)

    def read_stream(self, table: Table, apply_repairs: bool = False) -> DataFrame:
        """Read a streaming table incrementally as rows are appended.

        With ``apply_repairs``, existing repairs are applied; the stream must restart from scratch after a new one.
        """
        self._refuse_if_written_in_batch(table)
        self.declare(table)

        def read_parquet_stream(path: str) -> DataFrame:
            return (
                self.spark.readStream.schema(table.schema)
                .options(**FILE_STREAM_OPTIONS)
                .parquet(path)
            )

        repairs = self._replacements(table)[1] if apply_repairs else []
        stream_df = read_parquet_stream(self.table_folder(table)).filter(
            _unrepaired_predicate(repairs)
        )
        for repair in repairs:
            partition_columns = {
                column: lit(value) for column, value in repair["partition"].items()
            }
            stream_df = stream_df.unionByName(
                read_parquet_stream(f"{self.location}/{repair['folder']}").withColumns(
                    partition_columns
                )
            )
        return stream_df

    def replace(self, table: Table, rows: DataFrame, **partition: int) -> None:
        """Overwrite the table or a single partition, preserving the table's comment and tags.

        ``rows`` may omit the columns named in ``partition``. The data is written once, and readers see the
        previous version until the write completes.
        """
        name = self._batch_target(table)
        partition_spec = [f"{column}={value:d}" for column, value in partition.items()]
        table_entry, partition_entries = self._replacements(table)
        was_replaced = table_entry or any(
            not partition or entry["partition"] == partition
            for entry in partition_entries
        )
        with (
            unsorted_writes(rows.sparkSession)
            if table.partition_by and not partition
            else nullcontext()
        ):
            if was_replaced or files.has_content(
                self.spark, "/".join([self.table_folder(table), *partition_spec])
            ):
                self._write_replacement(table, rows, partition)
            else:
                target = f"{name} WITH ('compression' = '{_COMPRESSION}')"
                if partition:
                    target += f" PARTITION ({', '.join(partition_spec)})"
                rows = _cast_to_table_schema(table, rows, partition)
                rows.sparkSession.sql(
                    f"INSERT INTO {target} BY NAME SELECT * FROM {{rows}}", rows=rows
                )

    def repair(
        self, table: Table, rows: DataFrame, replace_where: str, **partition: int
    ) -> None:
        """Replace the records matching ``replace_where`` with ``rows`` in one partition of a streaming table.

        The stream keeps appending as before, so this SQL predicate must not match any future rows. The
        table becomes a view over the streamed rows and the latest repair of each partition.
        """
        if not self._is_fed_by_stream(table):
            raise ValueError(
                f"{table.name} is not fed by a stream; replace its rows instead."
            )
        self._write_replacement(table, rows, partition, superseded=replace_where)

    def replace_by_view(
        self, table: Table, query: str, source_tables: Sequence[Table]
    ) -> None:
        """Replace the table with a view over other warehouse tables. The view persists across sessions."""
        query_template = query.replace(f"`{self.schema}`.", _SCHEMA_PLACEHOLDER)
        self.replacements(table).append(
            partition={}, query=query_template, inputs=list(map(asdict, source_tables))
        )
        self.declare(table)

    def replace_all(self, *writes: tuple[Table, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        map_concurrently(self.spark, lambda write: self.replace(*write), writes)

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(table, rows)
        return self.read(table)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows without modifying existing data."""
        data_columns = [
            column for column in table.columns if column not in table.partition_by
        ]
        rows.select(*data_columns, *table.partition_by).write.insertInto(
            self._batch_target(table)
        )

    def append_stream(self, table: Table, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the stream to the table with exactly-once semantics across restarts."""
        self._refuse_if_written_in_batch(table)
        self.declare(table)
        return (
            stream_df.select(*table.columns)
            .writeStream.format("parquet")
            .partitionBy(*table.partition_by)
            .option("compression", _COMPRESSION)
            .options(
                path=self.table_folder(table),
                checkpointLocation=self.progress_folder(table),
            )
        )

    def inventory(self, *tables: Table) -> DataFrame:
        """Return the name, layer tag, row count and column count of each table as stored."""
        summaries = []
        for table in tables:
            name = self.declare(table)
            tags = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
            summaries.append(
                self.read(table).select(
                    lit(table.name).alias("table_name"),
                    lit(tags["layer"]).alias("layer"),
                    count("*").alias("row_count"),
                    lit(len(self.spark.table(name).columns)).alias("column_count"),
                )
            )
        return reduce(DataFrame.unionByName, summaries)

    def declare(self, table: Table) -> str:
        """Register the table in the catalog and return its qualified name."""
        if table.key:
            raise ValueError(
                f"{table.name} is kept by upserts; use it through an UpsertTable."
            )
        name = self.full_name(table)
        journal_version = len(self.replacements(table))
        registered_version, _ = self._declared.get(table.name, (0, []))
        if journal_version != registered_version or not self.spark.catalog.tableExists(
            name
        ):
            self._declared[table.name] = journal_version, self._declare_current(table)
        return name

    def refresh(self, table: Table) -> str:
        """Invalidate the cached file listing to pick up streaming writes, and return the table's qualified name."""
        name = self.declare(table)
        _, source_names = self._declared.get(table.name, (0, []))
        for table_name in source_names or [name]:
            self.spark.catalog.refreshTable(table_name)
        return name

    def replacements(self, table: Table) -> Journal:
        """Return the table's journal of replacements and repairs. Superseded directories can safely expire."""
        return Journal(self.spark, f"{self.location}/replacements/{table.name}/journal")

    def declare_view(self, table: Table, query: str) -> None:
        """Create or replace a SQL view with the table's name, comment and tags."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(table)} {_table_metadata_clause(table)} AS {query}"
        )

    def full_name(self, table: Table) -> str:
        """Return the quoted, schema-qualified table name."""
        return f"`{self.schema}`.`{table.name}`"

    def table_folder(self, table: Table) -> str:
        """Return the table's data directory."""
        return f"{self.location}/{table.name}"

    def progress_folder(self, table: Table) -> str:
        """Return the checkpoint location of the stream that writes to the table."""
        return f"{self.location}/progress/{table.name}"

    def pin(self, table: Table, setting: str, value: str) -> None:
        """Pin a setting of the table's stream, such as its source directory, on first use and reject later changes."""
        pin_dir = f"{self.location}/pins/{table.name}/{setting}"
        marker = f"{pin_dir}/{_digest(value)}"
        if files.has_content(self.spark, pin_dir) and not files.exists(
            self.spark, marker
        ):
            raise ValueError(
                f"{table.name} was started with another {setting} and cannot go on with {value}."
            )
        files.make_folder(self.spark, marker)

    def _claim_location(self) -> None:
        marker = f"{self.location}/_cartflow_warehouse"
        if not files.exists(self.spark, marker):
            if files.has_content(self.spark, self.location):
                raise ValueError(f"{self.location} is neither empty nor a warehouse.")
            files.make_folder(self.spark, marker)

    def _claim_schema(self) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` COMMENT 'Shop events, sessions, reports and scores' "
            f"LOCATION {_quote_sql_string(self.location)}"
        )
        location = unquote(
            self.spark.catalog.getDatabase(f"`{self.schema}`").locationUri
        )
        if location != unquote(self.location):
            raise ValueError(f"The schema {self.schema} already belongs to {location}.")

    def _write_replacement(
        self,
        table: Table,
        rows: DataFrame,
        partition: Mapping[str, int],
        **metadata: str,
    ) -> None:
        relative_path = f"replacements/{table.name}/{uuid.uuid4().hex}"
        writer = _cast_to_table_schema(table, rows, partition).write.partitionBy(
            *(() if partition else table.partition_by)
        )
        writer.parquet(f"{self.location}/{relative_path}", compression=_COMPRESSION)
        self.replacements(table).append(
            partition=partition, folder=relative_path, **metadata
        )
        self.declare(table)

    def _replacements(self, table: Table) -> tuple[dict, list[dict]]:
        """Return the latest full-table journal entry, if any, and the latest subsequent entry for each partition."""
        partition_entries = {}
        for entry in self.replacements(table).newest_first():
            if not entry["partition"]:
                return entry, list(partition_entries.values())
            partition_entries.setdefault(frozenset(entry["partition"].items()), entry)
        return {}, list(partition_entries.values())

    def _declare_current(self, table: Table) -> list[str]:
        """Sync the catalog with the journal. If the table is a view, return the names of its source tables."""
        table_entry, partition_entries = self._replacements(table)
        if "query" in table_entry:
            source_names = [
                self.declare(Table(**fields)) for fields in table_entry["inputs"]
            ]
            query = table_entry["query"].replace(
                _SCHEMA_PLACEHOLDER, f"`{self.schema}`."
            )
        elif partition_entries and self._is_fed_by_stream(table):
            source_names = [
                self._declare_folders(
                    replace(table, name=f"{table.name}_streamed"), table.name, []
                ),
                self._declare_folders(
                    replace(table, name=f"{table.name}_repairs"),
                    f"{table.name}_repairs",
                    partition_entries,
                ),
            ]
            streamed_query, repairs_query = (
                f"SELECT {', '.join(table.columns)} FROM {name}"
                for name in source_names
            )
            query = f"{streamed_query} WHERE {_unrepaired_predicate(partition_entries)} UNION ALL {repairs_query}"
        else:
            self._declare_folders(
                table, table_entry.get("folder", table.name), partition_entries
            )
            return []
        if self._kind(table) == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.full_name(table)}")
        self.declare_view(table, query)
        return source_names

    def _declare_folders(
        self, table: Table, path: str, partition_entries: Sequence[dict]
    ) -> str:
        """Register an external table at a warehouse-relative path, with custom locations for the given partitions."""
        name = self.full_name(table)
        path = f"{self.location}/{path}"
        table_type = self._kind(table)
        if table_type == "EXTERNAL" and not table.partition_by:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(path)}")
            return name
        if table_type in ("EXTERNAL", "VIEW"):
            self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")

        files.make_folder(self.spark, path)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet {partition_clause} "
            f"LOCATION {_quote_sql_string(path)} {_table_metadata_clause(table)}"
        )
        if (
            table.partition_by
            and files.has_content(self.spark, path)
            and not _has_commit_log(self.spark, path)
        ):
            self.spark.catalog.recoverPartitions(name)
        for entry in partition_entries:
            partition = ", ".join(_partition_predicates(entry))
            location = _quote_sql_string(f"{self.location}/{entry['folder']}")
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({partition}) LOCATION {location}"
            )
            self.spark.sql(
                f"ALTER TABLE {name} PARTITION ({partition}) SET LOCATION {location}"
            )
        return name

    def _kind(self, table: Table) -> str | None:
        name = self.full_name(table)
        return (
            self.spark.catalog.getTable(name).tableType
            if self.spark.catalog.tableExists(name)
            else None
        )

    def _batch_target(self, table: Table) -> str:
        """Register the table for a batch write and return its qualified name.

        Streaming tables are rejected: readers only see files in the commit log, so batch writes would be invisible.
        """
        if self._is_fed_by_stream(table):
            raise ValueError(
                f"{table.name} is fed by a stream and cannot also be written in batch."
            )
        return self.declare(table)

    def _refuse_if_written_in_batch(self, table: Table) -> None:
        """Reject a batch table as a streaming source or sink.

        A streaming reader would treat replaced rows as new, and a streaming writer would hide the batch rows.
        """
        if not self._is_fed_by_stream(table) and files.has_content(
            self.spark, self.table_folder(table)
        ):
            raise ValueError(
                f"{table.name} is written in batch and cannot also be used by a stream."
            )

    def _is_fed_by_stream(self, table: Table) -> bool:
        return _has_commit_log(self.spark, self.table_folder(table))


def _has_commit_log(spark: SparkSession, table_dir: str) -> bool:
    return files.exists(spark, f"{table_dir}/_spark_metadata")


def _cast_to_table_schema(
    table: Table, rows: DataFrame, partition: Mapping[str, int]
) -> DataFrame:
    fields = [
        field
        for field in StructType.fromDDL(table.schema)
        if field.name not in partition
    ]
    return rows.selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in fields)
    )


def _partition_predicates(entry: dict) -> list[str]:
    return [f"{column} = {value:d}" for column, value in entry["partition"].items()]


def _unrepaired_predicate(repairs: Sequence[dict]) -> str:
    predicates = [
        " AND ".join([*_partition_predicates(repair), f"({repair['superseded']})"])
        for repair in repairs
    ]
    return " AND ".join(f"NOT ({predicate})" for predicate in predicates) or "true"


def _table_metadata_clause(table: Table) -> str:
    tags = ", ".join(
        f"{_quote_sql_string(tag)} = {_quote_sql_string(value)}"
        for tag, value in table.tags.items()
    )
    return f"COMMENT {_quote_sql_string(table.comment)} TBLPROPERTIES ({tags})"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
