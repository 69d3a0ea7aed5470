"""Command-line interface: load or rebuild a lake, apply retention, show the dashboard, or run a stream or query."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from malthouse.catalog import get_all_queries
from malthouse.dashboard.panels import ALL_COUNTRIES
from malthouse.dashboard.session import DashboardSession
from malthouse.errors import LoadError
from malthouse.operators.frames import literal_frame
from malthouse.plans.lake import Lake
from malthouse.plans.load import replay_lines, run_load
from malthouse.plans.retention import LIVE_RUNS, apply_retention
from malthouse.plans.scheduled import run_scheduled
from malthouse.session import build_session
from malthouse.sources.http import HttpSource
from malthouse.sources.paging import FetchOptions, PageSource, RecordedSource
from malthouse.streaming.alerts import FailureWindows, StalledRuns
from malthouse.streaming.layers import GoldStream, SilverStream, QualityMonitor

STREAMS = {
    "silver": SilverStream,
    "gold": GoldStream,
    "quality": QualityMonitor,
    "failures": FailureWindows,
    "stalls": StalledRuns,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("malthouse").setLevel(logging.INFO)
    try:
        return args.command(args)
    except LoadError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1


def _build_parser() -> ArgumentParser:
    lake_parser = ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--lake", required=True, help="the folder that holds the layers and reports"
    )
    lake_parser.add_argument(
        "--site-id",
        type=int,
        default=1,
        help="this installation's id in the monitoring tables",
    )

    fetch_parser = ArgumentParser(add_help=False)
    source_group = fetch_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url",
        action="append",
        help="the address of a feed; repeat it for several feeds",
    )
    source_group.add_argument(
        "--recorded", help="a Parquet table of recorded responses"
    )
    fetch_parser.add_argument("--run-id", help="by default the present UTC time")
    fetch_parser.add_argument(
        "--parallel-requests", type=int, default=HttpSource.parallel_requests
    )
    for option in fields(FetchOptions):
        fetch_parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=option.type,
            default=option.default,
        )

    display_parser = ArgumentParser(add_help=False)
    display_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    parser = ArgumentParser(prog="malthouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], int], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("load", _load, lake_parser, fetch_parser)
    add_command("scheduled", _run_scheduled_load, lake_parser, fetch_parser)
    add_command("replay", _run_replay, lake_parser).add_argument(
        "--run-id", action="append", help="by default all runs"
    )
    add_command("retain", _run_retention, lake_parser).add_argument(
        "--live-runs", type=int, default=LIVE_RUNS
    )
    add_command("dashboard", _show_dashboard, lake_parser, display_parser).add_argument(
        "--country", default=ALL_COUNTRIES
    )

    stream_parser = add_command("stream", _run_stream, display_parser)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files land"
    )
    stream_parser.add_argument(
        "--state", required=True, help="the folder for the stream's tables and progress"
    )
    stream_parser.add_argument(
        "--every",
        help="an interval such as '1 minute'; by default it stops when it has caught up",
    )

    add_command("queries", _list_queries)
    query_parser = add_command("query", _run_query, display_parser)
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def _build_source(spark: SparkSession, args: Namespace) -> PageSource:
    options = FetchOptions(
        **{option.name: getattr(args, option.name) for option in fields(FetchOptions)}
    )
    if args.recorded:
        return RecordedSource(spark.read.parquet(args.recorded), options)
    feeds = [
        {"feed_id": feed_id, "url": url} for feed_id, url in enumerate(args.url, 1)
    ]
    feeds_df = literal_frame(spark, feeds, "feed_id bigint, url string")
    return HttpSource(feeds_df, options, parallel_requests=args.parallel_requests)


def _lake(args: Namespace) -> Lake:
    return Lake(build_session(), args.lake, args.site_id)


def _load(args: Namespace) -> int:
    """Load one run from the API through to gold and print its output paths."""
    lake = _lake(args)
    print(run_load(_build_source(lake.spark, args), lake, args.run_id).lines())
    return 0


def _run_scheduled_load(args: Namespace) -> int:
    """Load one run with a retry, and write a success marker or a failure log."""
    lake = _lake(args)
    run = run_scheduled(_build_source(lake.spark, args), lake, args.run_id)
    print(run.file_name)
    return 0 if run.succeeded else 1


def _run_replay(args: Namespace) -> int:
    """Rebuild silver and gold from the lake's bronze files."""
    lake = _lake(args)
    outcomes = replay_lines(lake.bronze.read_lines(args.run_id), lake)
    for run_id, outcome in sorted(outcomes.items()):
        print(f"{run_id}: {outcome.error or 'published'}")
    return 1 if any(outcome.error for outcome in outcomes.values()) else 0


def _run_retention(args: Namespace) -> int:
    """Archive gold data from old runs and print the directories that can now be deleted."""
    for directory in apply_retention(_lake(args), args.live_runs):
        print(directory)
    return 0


def _show_dashboard(args: Namespace) -> int:
    """Print the dashboard for the latest published run."""
    with DashboardSession(_lake(args)) as session:
        page = session.view(args.country)
        if page is None:
            print("No run has been published yet.")
            return 1
        print(f"Run {page.run_id} from {page.dataset_path}")
        page.options.orderBy("option_no").show(args.rows, truncate=False)
        page.figures.select("breweries_text", "types_text", "locations_text").show()
        for name in ("type", "state", "detail"):
            page.panels[name].orderBy("item_no").show(args.rows, truncate=False)
    return 0


def _run_stream(args: Namespace) -> int:
    """Incrementally update a table from the files that land in a directory."""
    job = STREAMS[args.name](build_session(), args.state)
    job.watch(args.inbox, args.every).awaitTermination()
    result = job.read(datetime.now(UTC)) if isinstance(job, StalledRuns) else job.read()
    result.show(args.rows, truncate=False)
    return 0


def _list_queries(args: Namespace) -> int:
    """List the queries."""
    for name, query in get_all_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")
    return 0


def _run_query(args: Namespace) -> int:
    """Run a query over a data directory."""
    result = get_all_queries()[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.printSchema()
        result.show(args.rows, truncate=False)
    return 0
