"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from lapledger.catalog import named_queries
from lapledger.domain import DATABASE_SEASONS, TELEMETRY_SEASONS, LoadType, Seasons
from lapledger.jobs.catch_up import BackfillJob
from lapledger.jobs.database import Database
from lapledger.jobs.extract_staging import ExtractStaging
from lapledger.jobs.extracts import extract_all
from lapledger.jobs.publishing import CHAMPIONSHIPS, CareerCache
from lapledger.jobs.scheduled import ScheduledDatabaseRun
from lapledger.jobs.staging import FileStaging
from lapledger.jobs.telemetry import TelemetryJob
from lapledger.jobs.warehouse import Warehouse
from lapledger.session import build_session
from lapledger.sinks.loads import Load
from lapledger.sources.landing import LandingZone
from lapledger.sources.tables import RawTables
from lapledger.streaming.championship import DriverPointsStream
from lapledger.streaming.job import StreamJob
from lapledger.streaming.live_timing import LeaderboardStream, PitStopStream
from lapledger.streaming.staging import (
    QualifyingDocumentStream,
    QualifyingFileStream,
    ResultDocumentStream,
)
from lapledger.streaming.telemetry import (
    LapTelemetryStream,
    MinuteMetricsStream,
    SampleIngestStream,
)

STREAMS: dict[str, type[StreamJob]] = {
    "result-documents": ResultDocumentStream,
    "qualifying-documents": QualifyingDocumentStream,
    "qualifying-files": QualifyingFileStream,
    "driver-points": DriverPointsStream,
    "leaderboard": LeaderboardStream,
    "pit-stops": PitStopStream,
    "sample-ingest": SampleIngestStream,
    "minute-figures": MinuteMetricsStream,
    "lap-telemetry": LapTelemetryStream,
}


def list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:32}{_get_docstring_summary(query)}")


def run_query(options: argparse.Namespace) -> None:
    """Run a named query and show the first rows, or write the full result as Parquet."""
    result_df = named_queries()[options.name](build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def run_sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the raw tables, a database's tables, or both."""
    spark = build_session()
    if options.data:
        RawTables(spark, options.data).create_views()
    if options.database:
        Database(spark, options.database).create_views()
    spark.sql(options.statement).show(options.rows, truncate=False)


def run_extracts(options: argparse.Namespace) -> None:
    """Export season- and race-level extracts as dated CSV files for downstream systems."""
    load = Load(options.load_type, options.extract_date, options.output)
    extract_all(_load_raw_tables(options), load, options.seasons or DATABASE_SEASONS)


def run_database(options: argparse.Namespace) -> None:
    """Extract, stage, normalise and publish season- and race-level data."""
    raw = _load_raw_tables(options)
    database = Database(raw.spark, options.output)
    if options.load_type == LoadType.FULL:
        database.run_full(
            raw, options.extract_date, options.seasons or DATABASE_SEASONS
        )
    else:
        database.run_incremental(raw, options.extract_date)


def run_catch_up(options: argparse.Namespace) -> None:
    """Backfill a database with late-arriving races and apply post-race penalties across full seasons."""
    backfill = BackfillJob(
        _load_raw_tables(options), options.extract_date, options.output
    )
    backfill.load_late_races()
    backfill.load_penalties(options.seasons or DATABASE_SEASONS)
    backfill.lacking.read().show()


def run_scheduled(options: argparse.Namespace) -> None:
    """Update a database with a full or incremental load per series, based on its load history."""
    seasons = options.seasons or DATABASE_SEASONS
    ScheduledDatabaseRun(
        _load_raw_tables(options), options.extract_date, options.output, seasons
    ).run()


def run_telemetry(options: argparse.Namespace) -> None:
    """Export qualifying and race telemetry as dated CSV files, with a per-session report."""
    load = Load(options.load_type, options.extract_date, options.output)
    job = TelemetryJob(
        _load_raw_tables(options), load, options.seasons or TELEMETRY_SEASONS
    )
    job.run()
    job.report().groupBy("session_code", "outcome").count().show()


def run_extract_staging(options: argparse.Namespace) -> None:
    """Stage the CSV files from a single load and report unexpected files."""
    load = Load(options.load_type, options.extract_date, options.folder)
    ExtractStaging(build_session(), options.output).stage(load).show(truncate=False)


def run_file_staging(options: argparse.Namespace) -> None:
    """Load a backlog of CSV files spanning multiple series and dates into staging tables."""
    spark = build_session()
    staging = FileStaging(spark, options.output)
    landing = LandingZone(spark, options.folder or f"{options.output}/landing")
    if options.data:
        landing.land(RawTables(spark, options.data).staged_files)
    if options.load_type == LoadType.FULL:
        staging.load_full(landing).show()
    else:
        staging.load_incremental(landing)


def run_warehouse(options: argparse.Namespace) -> None:
    """Load the warehouse's star schema and its copy of the standings via a staging directory."""
    raw = _load_raw_tables(options)
    warehouse = Warehouse(raw.spark, options.output)
    warehouse.run(raw, options.load_type, options.seasons or TELEMETRY_SEASONS)
    warehouse.copy_standings(raw)
    warehouse.fact_totals().show()


def run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates its tables as files arrive in the raw table directories."""
    job = STREAMS[options.name](build_session(), options.output, options.data)
    if options.interval:
        job.start(options.interval).awaitTermination()
    else:
        job.catch_up()
        job.result().show()


def show_standings(options: argparse.Namespace) -> None:
    """Show a database's championship standings as of a race date."""
    spark = build_session()
    view = (
        Database(spark, options.output)
        .standings[options.championship]
        .create_view(options.race_date)
    )
    spark.table(view).orderBy("series_id", "standing").show(
        options.rows, truncate=False
    )


def refresh_careers(options: argparse.Namespace) -> None:
    """Refresh the career statistics cache."""
    raw = _load_raw_tables(options)
    CareerCache(raw.spark, options.output).refresh(raw)


def show_career(options: argparse.Namespace) -> None:
    """Look up a driver in the career statistics cache."""
    CareerCache(build_session(), options.output).lookup(options.driver_ref).show(
        truncate=False
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``action`` to its handler function."""
    data = _build_option_parser(
        "--data", required=True, help="folder of the raw tables"
    )
    output = _build_option_parser(
        "--output", required=True, help="folder that holds the job's tables and state"
    )
    load_type = _build_option_parser(
        "--load-type", required=True, type=LoadType, choices=list(LoadType)
    )
    extract_date = _build_option_parser(
        "--extract-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    seasons = _build_option_parser(
        "--seasons",
        type=season_range,
        metavar="FIRST-LAST",
        help="the seasons that are read whole",
    )
    rows = _build_option_parser(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(
        prog="lapledger", description="Motorsport ETL and analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", list_queries)
    query_parser = add_command("query", run_query, data, rows)
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument("--output", help="new folder for the result")
    sql_parser = add_command("sql", run_sql, rows)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--data", help="folder of the raw tables")
    sql_parser.add_argument("--database", help="output folder of a database run")
    add_command("extract", run_extracts, data, output, load_type, extract_date, seasons)
    add_command(
        "database", run_database, data, output, load_type, extract_date, seasons
    )
    add_command("catch-up", run_catch_up, data, output, extract_date, seasons)
    add_command("scheduled", run_scheduled, data, output, extract_date, seasons)
    add_command(
        "telemetry", run_telemetry, data, output, load_type, extract_date, seasons
    )
    stage_parser = add_command(
        "stage", run_extract_staging, output, load_type, extract_date
    )
    stage_parser.add_argument(
        "--folder",
        required=True,
        help="folder that holds FullProcessed and IncrementalProcessed",
    )
    source_group = add_command(
        "stage-files", run_file_staging, output, load_type
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--folder", help="folder in which the files lie")
    source_group.add_argument(
        "--data", help="folder of the raw tables, whose staged_files are landed first"
    )
    add_command("warehouse", run_warehouse, data, output, load_type, seasons)
    stream_parser = add_command("stream", run_stream, data, output)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    standings_parser = add_command("standings", show_standings, output, rows)
    standings_parser.add_argument("championship", choices=CHAMPIONSHIPS)
    standings_parser.add_argument("race_date", type=date.fromisoformat)
    add_command("refresh-careers", refresh_careers, data, output)
    add_command("career", show_career, output).add_argument("driver_ref")
    return parser


def season_range(text: str) -> Seasons:
    """Parse a season range such as ``2022-2023``, or a single season such as ``2022``."""
    first, _, last = text.partition("-")
    return Seasons(int(first), int(last or first))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lapledger").setLevel(logging.INFO)
    options.action(options)


def _build_option_parser(flag: str, **kwargs) -> argparse.ArgumentParser:
    """Build a parent parser for an option shared by several subcommands."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(flag, **kwargs)
    return parser


def _load_raw_tables(options: argparse.Namespace) -> RawTables:
    return RawTables(build_session(), options.data)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
