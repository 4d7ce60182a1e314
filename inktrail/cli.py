"""Command-line interface: `python -m inktrail --help` or `spark-submit inktrail/__main__.py --help`."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timezone
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from inktrail.plans.catalog import all_plans
from inktrail.reports.extracts import refresh_extract
from inktrail.reports.views import query_views
from inktrail.schemas import (
    ENVELOPE_FEED,
    ENVELOPES,
    LISTING_PAGES,
    RECIPIENT_DOCS,
    RECIPIENTS,
)
from inktrail.session import build_session
from inktrail.sources.database import Database
from inktrail.sources.inputs import bootstrap_store
from inktrail.sources.pages import read_page_files
from inktrail.sources.remote import Service
from inktrail.sources.store import Store
from inktrail.sources.tables import read_parquet
from inktrail.streaming import alerts, metrics
from inktrail.streaming.base import stream_reader, read_parquet_stream
from inktrail.streaming.sync import start_feed_sync, start_page_sync
from inktrail.sync import mirror, remote, repairs, runs
from inktrail.sync.checkpoint import LOOKBACK_DAYS, utc_now

MAX_DISPLAY_ROWS = 50
MAX_DISPLAY_WIDTH = 160

STREAMS = (
    "feed-sync",
    "page-sync",
    "health",
    "totals",
    "transitions",
    "hourly",
    "overdue",
)


def _moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def _service(location: str) -> Service:
    """Load a service. Its module is pickled by value, so executors do not need it installed."""
    module_name, attr_name = location.split(":")
    module = import_module(module_name)
    cloudpickle.register_pickle_by_value(module)
    return getattr(module, attr_name)


# Shared argparse option definitions, keyed by option name.
_OPTIONS = {
    "store": {"help": "folder of the store"},
    "feed": {"help": "Parquet files of delivered snapshots"},
    "pages": {"help": "Parquet files of landed responses"},
    "raw": {
        "help": "pages are files <listing>_<offset>.json instead",
        "action": "store_true",
    },
    "recipient-docs": {"help": "Parquet files of recipients documents"},
    "service": {"help": "a Service object, as package.module:name", "type": _service},
    "ids": {"help": "Parquet files with a column envelope_id"},
    "now": {
        "help": "ISO 8601 time of the run; by default the present",
        "type": _moment,
    },
    "to": {"help": "ISO 8601 time from which to sync again", "type": _moment},
    "lookback-days": {
        "help": "reach of a first run",
        "type": int,
        "default": LOOKBACK_DAYS,
    },
    "max-error-share": {
        "help": "commit nothing if more fail",
        "type": float,
        "default": 1.0,
    },
    "job": {"help": "which streaming job", "choices": STREAMS},
    "source": {"help": "folder in which Parquet files land"},
    "interval": {
        "help": "such as '1 hour'; by default work off what has landed and end"
    },
    "max-files": {"help": "the most files to a batch", "type": int},
    "url": {"help": "JDBC URL of the database"},
    "jdbc-options": {
        "help": "JSON file with user, password and other options",
        "type": Path,
    },
    "views": {"help": "also offer the five views, from now on", "action": "store_true"},
    "query": {"help": "SQL over the five views"},
    "plan": {
        "help": "see the command `plans`",
        "choices": all_plans(),
        "metavar": "PLAN",
    },
    "data": {"help": "a store, or a folder of <table>.parquet"},
    "output": {"help": "folder for the result"},
}

_commands: dict[str, tuple[Callable, Sequence[str], Sequence[str]]] = {}


def _register_command(*required: str, optional: Sequence[str] = ()) -> Callable:
    """Register a function as a subcommand named after it, using its docstring as help text."""

    def register(handler: Callable) -> Callable:
        _commands[handler.__name__.replace("_", "-")] = (handler, required, optional)
        return handler

    return register


def _answers(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.recipient_docs:
        raise ValueError("this job needs --recipient-docs")
    return read_parquet(spark, args.recipient_docs, RECIPIENT_DOCS)


def _read_stored_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    snapshot = Store(spark, args.store).snapshot()
    return snapshot.read(ENVELOPES), snapshot.read(RECIPIENTS)


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return Database(spark, args.url, options)


@_register_command("store", "service", optional=["now", "lookback-days"])
def sync_remote(spark: SparkSession, args: Namespace) -> runs.RunSummary:
    """Pull the changes since the checkpoint from the service and merge them."""
    return remote.sync_remote(
        Store(spark, args.store), args.service, args.now, args.lookback_days
    )


@_register_command(
    "store",
    "feed",
    "recipient-docs",
    optional=["now", "lookback-days", "max-error-share"],
)
def sync_feed(spark: SparkSession, args: Namespace) -> runs.RunSummary:
    """Merge the feed snapshots that changed since the checkpoint."""

    def check_error_rate(summary: runs.RunSummary) -> None:
        if summary.errors > args.max_error_share * summary.found:
            raise SystemExit(
                f"{summary.errors} of {summary.found} failed; nothing is committed"
            )

    store = Store(spark, args.store)
    feed_df = read_parquet(spark, args.feed, ENVELOPE_FEED)
    return runs.sync_feed(
        store,
        feed_df,
        _answers(spark, args),
        args.now,
        args.lookback_days,
        check_error_rate,
    )


@_register_command("store", "pages", "recipient-docs", optional=["raw", "now"])
def sync_pages(spark: SparkSession, args: Namespace) -> runs.RunSummary:
    """Merge complete listings from landed API responses."""
    if args.raw:
        responses_df = read_page_files(spark.read, args.pages)
    else:
        responses_df = read_parquet(spark, args.pages, LISTING_PAGES)
    return runs.sync_pages(
        Store(spark, args.store), responses_df, _answers(spark, args), args.now
    )


@_register_command(
    "job",
    "store",
    "source",
    optional=["raw", "recipient-docs", "interval", "max-files"],
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a source directory, once or at a trigger interval."""
    store = Store(spark, args.store)
    load_recipient_docs = partial(_answers, spark, args)
    start_query = {
        "feed-sync": partial(start_feed_sync, recipient_docs=load_recipient_docs),
        "page-sync": partial(start_page_sync, recipient_docs=load_recipient_docs),
        "health": partial(
            metrics.start_sync_health, recipient_docs=load_recipient_docs
        ),
        "totals": partial(metrics.start_live_totals, envelopes=store.read(ENVELOPES)),
        "transitions": partial(
            alerts.start_status_transitions, envelopes=store.read(ENVELOPES)
        ),
        "hourly": metrics.start_hourly_changes,
        "overdue": alerts.start_overdue_alerts,
    }[args.job]
    if args.job != "page-sync":
        source_df = read_parquet_stream(
            spark, args.source, ENVELOPE_FEED, args.max_files
        )
    elif args.raw:
        source_df = read_page_files(stream_reader(spark, args.max_files), args.source)
    else:
        source_df = read_parquet_stream(
            spark, args.source, LISTING_PAGES, args.max_files
        )
    start_query(source_df, store, interval=args.interval).awaitTermination()


@_register_command("store", "to")
def rewind(spark: SparkSession, args: Namespace) -> None:
    """Reset the checkpoint to an earlier time so the next run resyncs from there."""
    runs.set_checkpoint(Store(spark, args.store), args.to)


@_register_command("store", "recipient-docs", optional=["now"])
def replay_quarantine(spark: SparkSession, args: Namespace) -> runs.RunSummary:
    """Reprocess quarantined documents."""
    return repairs.replay_quarantine(
        Store(spark, args.store), _answers(spark, args), args.now
    )


@_register_command("store", "feed", "recipient-docs", optional=["now"])
def restore_newest(spark: SparkSession, args: Namespace) -> runs.RunSummary:
    """Restore the latest snapshots where late-arriving, older ones overwrote them."""
    feed_df = read_parquet(spark, args.feed, ENVELOPE_FEED)
    return repairs.restore_latest_snapshots(
        Store(spark, args.store), feed_df, _answers(spark, args), args.now
    )


@_register_command("store", "service", "ids", optional=["now"])
def refetch(spark: SparkSession, args: Namespace) -> runs.RunSummary:
    """Refetch the given envelopes from the service and merge them."""
    ids_df = spark.read.schema("envelope_id string").parquet(args.ids)
    return remote.refetch_envelopes(
        Store(spark, args.store), args.service, ids_df, args.now
    )


@_register_command("store", "data")
def import_files(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a store from existing Parquet tables, which are read in place."""
    bootstrap_store(Store(spark, args.store), args.data)


@_register_command("store", "url", optional=["jdbc-options"])
def import_database(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a store from the three tables of a SQL database."""
    mirror.import_database(Store(spark, args.store), _build_database(spark, args))


@_register_command("store", "url", optional=["jdbc-options", "views"])
def publish(spark: SparkSession, args: Namespace) -> None:
    """Sync the store to a SQL database."""
    mirror.mirror_store(
        Store(spark, args.store), _build_database(spark, args), args.views
    )


@_register_command("store", "output")
def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the Parquet extract of the five views, and show its manifest."""
    return refresh_extract(args.output, *_read_stored_tables(spark, args))


def _write_or_return(df: DataFrame, args: Namespace) -> DataFrame | None:
    return df.write.parquet(args.output) if args.output else df


@_register_command("store", "query", optional=["output"])
def sql(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a SQL query against the five views."""
    return _write_or_return(
        query_views(*_read_stored_tables(spark, args), args.query), args
    )


@_register_command("plan", "data", optional=["output"])
def run(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined plan."""
    return _write_or_return(all_plans()[args.plan](spark, args.data), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "inktrail", description="Sync and analytics for signing envelopes."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
        subparser.set_defaults(action=handler, now=utc_now())
    subparsers.add_parser("plans", help="List the ready-made plans.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. A sync prints its counts as JSON; a query shows its first rows."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name:30}{plan.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("inktrail").setLevel(logging.INFO)
    result = args.action(spark or build_session(), args)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_WIDTH)
    elif result:
        print(json.dumps(asdict(result)))
