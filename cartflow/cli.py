"""The command line: refresh a warehouse, train and score, run a stream, or show a table or query."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartflow.models import queries as model_queries
from cartflow.models.incentives import INCENTIVE_COST
from cartflow.models.registry import load_model
from cartflow.operators import audits
from cartflow.operators import queries as event_queries
from cartflow.operators.features import live_features
from cartflow.plans import batch_loads, modelling, refresh
from cartflow.plans import queries as job_queries
from cartflow.runtime import build_session, materialize
from cartflow.sources import tables
from cartflow.sources.landing import read_landed_events
from cartflow.sources.upserts import UpsertTable
from cartflow.sources.warehouse import Warehouse
from cartflow.streaming import carts, ingest, repeats, reports, risk, sessions
from cartflow.streaming import queries as stream_queries
from cartflow.streaming.runner import run

TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}

QUERIES = {
    name: query
    for module in (event_queries, job_queries, stream_queries, model_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each streaming job name to its (source table, job function).
STREAMS = {
    "clean": (tables.RECEIVED_EVENTS, ingest.clean),
    "quarantine": (tables.RECEIVED_EVENTS, ingest.quarantine),
    "rule-counts": (tables.RECEIVED_EVENTS, reports.keep_rule_counts),
    "unique-events": (tables.CLEAN_EVENTS, repeats.keep_unique_events),
    "sessions": (tables.CLEAN_EVENTS, sessions.keep_sessions),
    "segments": (tables.CLEAN_EVENTS, reports.keep_segments),
    "prices": (tables.CLEAN_EVENTS, reports.keep_prices),
    "hourly-activity": (tables.CLEAN_EVENTS, reports.keep_hourly_activity),
    "unbought-carts": (tables.CLEAN_EVENTS, carts.keep_unbought_carts),
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it to a new Parquet directory."""
    args = _build_parser().parse_args(argv)
    result_df = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.rows, truncate=False)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new event files and bring sessions, features and reports up to date."""
    return refresh.refresh_all(
        args.landing, _open_warehouse(spark, args), args.incremental, args.force
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """In a warehouse that no stream feeds, replace one month from all landed files and rebuild the reports."""
    warehouse = _open_warehouse(spark, args)
    batch_loads.backfill_month(
        read_landed_events(spark, args.landing),
        warehouse,
        args.month.year,
        args.month.month,
    )
    refresh.rebuild_derived_tables(warehouse)
    return audits.daily_volume(warehouse.read(tables.CLEAN_EVENTS)).orderBy(
        "event_date"
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """In a refreshed warehouse, clean one month again from the stored raw events and correct the reports."""
    return refresh.repair_month(
        _open_warehouse(spark, args), args.month.year, args.month.month
    )


def _files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the landed files that hold rows, without storing anything."""
    return audits.file_lineage(read_landed_events(spark, args.landing)).orderBy(
        "source_file"
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and compare both classifiers on the stored features, and store the better one."""
    warehouse = _open_warehouse(spark, args)
    if args.live:
        features = materialize(live_features(warehouse.read(tables.CLEAN_EVENTS)))
    else:
        features = warehouse.read(tables.FEATURES)
    return modelling.train_and_compare(features, warehouse, args.model)


def _train_offers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store a model for open carts with its cheapest threshold, and rehearse its offers on the stored events."""
    warehouse = _open_warehouse(spark, args)
    return modelling.offer_to_open_carts(
        warehouse.read(tables.CLEAN_EVENTS), warehouse, args.model, args.cost
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the stored features with a stored model."""
    warehouse = _open_warehouse(spark, args)
    return modelling.score_sessions(
        warehouse.read(tables.FEATURES), warehouse, args.model
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new event files, and nothing more."""
    run(
        spark, ingest.load_files(args.landing, _open_warehouse(spark, args)), args.every
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Feed the new rows of an event table to a streaming job."""
    warehouse = _open_warehouse(spark, args)
    source_table, job = STREAMS[args.job]
    run(spark, job(warehouse.read_stream(source_table), warehouse), args.every)


def _risk(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the abandonment risk of open carts current."""
    warehouse = _open_warehouse(spark, args)
    events = warehouse.read_stream(tables.CLEAN_EVENTS)
    model = load_model(warehouse, args.model)
    run(
        spark,
        risk.maintain_session_risk(events, warehouse, model, args.into),
        args.every,
    )


def _offers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Offer one incentive to each open cart whose risk reaches the threshold."""
    warehouse = _open_warehouse(spark, args)
    events = warehouse.read_stream(tables.CLEAN_EVENTS)
    model = load_model(warehouse, args.model)
    max_idle = timedelta(minutes=args.idle_minutes)
    threshold = (
        modelling.stored_threshold(warehouse, args.model)
        if args.threshold is None
        else args.threshold
    )
    run(
        spark,
        risk.offer_incentives(events, warehouse, model, threshold, max_idle=max_idle),
        args.every,
    )


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a stored table."""
    warehouse = _open_warehouse(spark, args)
    table = TABLES[args.table]
    return UpsertTable(warehouse, table).read() if table.key else warehouse.read(table)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet datasets."""
    return QUERIES[args.name](spark, args.data)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.schema)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "--landing": {
            "required": True,
            "help": "folder in which the CSV event files land",
        },
        "--warehouse": {
            "required": True,
            "help": "folder that holds the tables, stream progress and models",
        },
        "--schema": {
            "help": "catalog schema for the tables; by default named after the warehouse folder"
        },
        "--incremental": {
            "action": "store_true",
            "help": "keep running totals instead of reading all events",
        },
        "--force": {
            "action": "store_true",
            "help": "replace the derived tables even if no event is new",
        },
        "--month": {
            "required": True,
            "type": _month,
            "help": "the UTC month to replace, such as 2024-01",
        },
        "--model": {"required": True, "help": "name of the model in the warehouse"},
        "--live": {
            "action": "store_true",
            "help": "learn from unfinished sessions, for risk and offers, not score",
        },
        "--into": {
            "default": tables.SESSION_RISK.name,
            "help": "the risk table; each model needs its own",
        },
        "--threshold": {
            "type": float,
            "help": "risk at which to make an offer; by default the model's own",
        },
        "--cost": {
            "type": int,
            "default": INCENTIVE_COST,
            "help": "missed carts that one wasted offer is worth",
        },
        "--idle-minutes": {
            "type": int,
            "default": 30,
            "help": "make no offer to a session idle for longer",
        },
        "--every": {
            "help": "keep running at this interval, such as '30 seconds', instead of stopping"
        },
        "--data": {"required": True, "help": "folder that holds the Parquet datasets"},
        "--rows": {"type": int, "default": 20, "help": "number of result rows to show"},
        "--output": {
            "help": "write the whole result to this new folder instead of showing it"
        },
        "job": {"choices": sorted(STREAMS)},
        "table": {"choices": sorted(TABLES), "metavar": "table", "help": "%(choices)s"},
        "name": {"choices": sorted(QUERIES), "metavar": "name", "help": "%(choices)s"},
    }
    parser = argparse.ArgumentParser(prog="cartflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, *arg_names: str) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])

    warehouse_args = ("--warehouse", "--schema")
    output_args = ("--rows", "--output")
    add_command(
        "refresh",
        _refresh,
        "--landing",
        "--incremental",
        "--force",
        *warehouse_args,
        *output_args,
    )
    add_command(
        "backfill", _backfill, "--landing", "--month", *warehouse_args, *output_args
    )
    add_command("repair", _repair, "--month", *warehouse_args, *output_args)
    add_command("files", _files, "--landing", *output_args)
    add_command("train", _train, "--model", "--live", *warehouse_args, *output_args)
    add_command(
        "train-offers",
        _train_offers,
        "--model",
        "--cost",
        *warehouse_args,
        *output_args,
    )
    add_command("score", _score, "--model", *warehouse_args, *output_args)
    add_command("load", _load, "--landing", *warehouse_args, "--every")
    add_command("stream", _stream, "job", *warehouse_args, "--every")
    add_command("risk", _risk, "--model", "--into", *warehouse_args, "--every")
    add_command(
        "offers",
        _offers,
        "--model",
        "--threshold",
        "--idle-minutes",
        *warehouse_args,
        "--every",
    )
    add_command("show", _show, "table", *warehouse_args, *output_args)
    add_command("query", _query, "name", "--data", *output_args)
    return parser
