"""Sync a ledger of resource offers into a store, and report on the nodes behind them."""

import argparse
import json
import logging
import pkgutil
import time
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from offerbook.operators.nodes import PICK_STRATEGIES
from offerbook.plans.refresh import (
    ReportSettings,
    Site,
    archive_old_requests,
    export_report,
    refresh_report,
)
from offerbook.plans.sync import SyncSettings
from offerbook.queries.catalog import all_queries
from offerbook.schemas import (
    CHAIN_HEADS_SCHEMA,
    DEAD_LETTERS_SCHEMA,
    FEED_SCHEMA,
    LEDGER_SCHEMA,
)
from offerbook.session import build_session
from offerbook.sources.database import Database
from offerbook.sources.ledger import ArchivedLedger, Ledger
from offerbook.sources.remote import DEFAULT_CONNECTIONS, RemoteLedger
from offerbook.sources.tables import Table
from offerbook.sql import register_views_and_functions
from offerbook.streaming.batches import StreamSettings
from offerbook.streaming.store import stream_sync


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("offerbook").setLevel(logging.INFO)
    options.run(options)


def _refresh(options: argparse.Namespace) -> None:
    spark = build_session()
    sync_settings = SyncSettings(
        start_from_zero=options.start_from_zero,
        hours_back=options.hours_back,
        block_seconds=options.block_seconds,
        narrow=options.narrow,
        commits=options.commits,
        ids_per_commit=options.ids_per_commit,
    )
    site = _build_site(spark, options)
    ledger = _load_ledger(spark, options)
    dead_letters = Table(spark, f"{options.home}/dead_letters", DEAD_LETTERS_SCHEMA)
    failure_sink = dead_letters if options.client else None
    result = refresh_report(
        site,
        ledger,
        options.as_of,
        sync_settings,
        _build_report_settings(options),
        failure_sink,
    )
    print(json.dumps(asdict(result)))


def _export(options: argparse.Namespace) -> None:
    site = _build_site(build_session(), options)
    print(
        json.dumps(
            asdict(export_report(site, options.as_of, _build_report_settings(options)))
        )
    )


def _follow(options: argparse.Namespace) -> None:
    spark = build_session()
    feed = spark.readStream.schema(FEED_SCHEMA).parquet(options.landing)
    settings = StreamSettings(f"{options.home}/checkpoints/follow", options.every)
    stream_sync(feed, _build_site(spark, options).store, settings).awaitTermination()


def _compact(options: argparse.Namespace) -> None:
    site = Site.in_folder(build_session(), options.home)
    site.store.compact("dpRequestId")
    for table in (site.store, site.nodes, site.rollup):
        for path in table.superseded_paths():
            print(path)


def _archive(options: argparse.Namespace) -> None:
    archive_old_requests(_build_site(build_session(), options), options.before)


def _sql(options: argparse.Namespace) -> None:
    spark = build_session()
    site = _build_site(spark, options)
    register_views_and_functions(site.store.read(), site.nodes.read())
    _write_or_show(spark.sql(options.statement), options)


def _query(options: argparse.Namespace) -> None:
    _write_or_show(all_queries()[options.name](build_session(), options.data), options)


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_site(spark: SparkSession, options: argparse.Namespace) -> Site:
    database = Database.from_session(spark)
    if database:
        return Site.in_database(spark, database, options.home)
    return Site.in_folder(spark, options.home)


def _load_ledger(spark: SparkSession, options: argparse.Namespace) -> Ledger:
    if options.client:
        return RemoteLedger(
            spark, pkgutil.resolve_name(options.client), options.connections
        )
    heads = (
        spark.read.schema(CHAIN_HEADS_SCHEMA).parquet(options.heads)
        if options.heads
        else None
    )
    return ArchivedLedger(
        spark.read.schema(LEDGER_SCHEMA).parquet(options.archive), heads
    )


def _build_report_settings(options: argparse.Namespace) -> ReportSettings:
    return ReportSettings(
        options.pick, options.zone, options.updated_from, options.parts
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offerbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, summary, *option_groups) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "refresh",
        _refresh,
        "sync, repair and report",
        _add_home_argument,
        _add_sync_arguments,
        _add_report_arguments,
    )
    add_command(
        "export",
        _export,
        "report on the store as it is",
        _add_home_argument,
        _add_report_arguments,
    )
    follow_parser = add_command(
        "follow", _follow, "store records as they land in a folder", _add_home_argument
    )
    follow_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files land"
    )
    follow_parser.add_argument(
        "--every", help='keep running, with a batch every e.g. "1 minute"'
    )
    add_command(
        "compact",
        _compact,
        "merge the store's files; list those now unused",
        _add_home_argument,
    )
    archive_parser = add_command(
        "archive", _archive, "move old requests out of the store", _add_home_argument
    )
    archive_parser.add_argument(
        "--before", type=int, required=True, help="epoch second of the cutoff"
    )
    sql_parser = add_command(
        "sql", _sql, "run SQL over the store", _add_home_argument, _add_output_argument
    )
    sql_parser.add_argument("statement")
    query_parser = add_command(
        "query",
        _query,
        "run a query over a folder of input tables",
        _add_output_argument,
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    add_command("list", _list_queries, "list the queries")
    return parser


def _add_home_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--home", required=True, help="folder of the tables and reports"
    )


def _add_output_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the result; without it, show a preview"
    )


def _add_sync_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--archive", help="Parquet archive of the ledger")
    source_group.add_argument(
        "--client", help="module:callable that connects to the live ledger"
    )
    add = parser.add_argument
    defaults = SyncSettings()
    add(
        "--heads",
        help="Parquet polls of the chain, for a first look back into an archive",
    )
    add(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="parallel calls to a live ledger",
    )
    add("--start-from-zero", action="store_true", help="cover the ledger from index 0")
    add(
        "--hours-back",
        type=float,
        default=defaults.hours_back,
        help="a first run's look-back",
    )
    add(
        "--block-seconds",
        type=float,
        default=defaults.block_seconds,
        help="the chain's pace",
    )
    add("--narrow", action="store_true", help="clip values to narrow column types")
    add("--commits", type=int, default=defaults.commits, help="least commits per pass")
    add("--ids-per-commit", type=int, help="ids to ask for between two commits")


def _add_report_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    defaults = ReportSettings()
    add("--as-of", type=int, default=int(time.time()), help="epoch second of the run")
    add(
        "--pick",
        choices=PICK_STRATEGIES,
        default=defaults.pick,
        help="request that supplies an offer",
    )
    add(
        "--zone", default=defaults.zone, help="time zone of the report's name and times"
    )
    add(
        "--updated-from",
        choices=("updated_at", "local_created_at"),
        default=defaults.updated_from,
    )
    add("--parts", type=int, help="number of files in the report")
