"""Command-line interface for the end-to-end jobs: ``python -m tallymill JOB --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallymill.baskets.report import run_mining
from tallymill.functions.dates import require_date
from tallymill.graphs.triangles import run_triangles
from tallymill.logs.sequences import run_page_sequences
from tallymill.logs.url_counts import run_url_counts, run_url_counts_merge
from tallymill.orders.customers import run_lapsed_customers
from tallymill.orders.delivery import run_late_suppliers
from tallymill.orders.revenue import (
    run_order_revenue,
    run_returned_item_revenue,
    run_shipping_priority,
)
from tallymill.plans.snapshot import temporary_snapshots
from tallymill.reports import REPORTS, describe_reports, run_report
from tallymill.session import build_session
from tallymill.sources.line_tables import run_import_lines
from tallymill.sources.quarantine import BadLineError
from tallymill.streaming.arrivals import read_text_stream
from tallymill.streaming.counts import HourlyTraffic, UrlCounts, WordCounts
from tallymill.streaming.sessions import HostSessions
from tallymill.text.word_count import run_word_count
from tallymill.web.audience import run_retention
from tallymill.web.unvisited import run_weblog_analysis

_LINE_STREAMS = {
    "url-counts": UrlCounts,
    "word-counts": WordCounts,
    "hourly-traffic": HourlyTraffic,
    "sessions": HostSessions,
}


def run_line_stream(
    spark: SparkSession, name: str, inbox: str, path: str, every: str | None = None
) -> None:
    """Incrementally update a stored result from new text files in a directory."""
    job = _LINE_STREAMS[name](spark, path)
    lines = read_text_stream(spark, inbox)
    if every is None:
        job.catch_up(lines)
    else:
        job.start(lines, every=every)
        spark.streams.awaitAnyTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, whose options map to the job function's parameters."""
    parser = argparse.ArgumentParser(prog="tallymill")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

    def add_job(
        name: str, function: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(function).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(function=function)
        for option in required_options:
            command.add_argument(option, required=True)
        return command

    def add_output_options(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        output_group = command.add_mutually_exclusive_group(required=True)
        output_group.add_argument("--output")
        output_group.add_argument(
            "--preview", type=int, metavar="N", help="print only so many rows"
        )
        return command

    add_job("url-counts", run_url_counts, "--log-path", "--output")
    add_job("merge-url-counts", run_url_counts_merge, "--log-path", "--store-path")
    add_job("word-count", run_word_count, "--text-path", "--output")

    command = add_job("page-sequences", run_page_sequences, "--log-path", "--output")
    command.add_argument(
        "--support",
        type=float,
        help="the share of the sessions that must hold a sequence",
    )

    order_path_options = "--orders-path", "--line-items-path"
    command = add_job(
        "order-revenue", run_order_revenue, *order_path_options, "--status", "--output"
    )
    command.add_argument(
        "--shipped-after", type=require_date, required=True, help="yyyy-MM-dd, excluded"
    )
    command.add_argument(
        "--shipped-through",
        type=require_date,
        required=True,
        help="yyyy-MM-dd, included",
    )

    command = add_job(
        "shipping-priority",
        run_shipping_priority,
        "--customers-path",
        *order_path_options,
        "--output",
    )
    command.add_argument("--segment", help="the customers' market segment")
    command.add_argument(
        "--day", type=require_date, help="ordered before and shipped after this day"
    )

    returns_path_options = "--customers-path", *order_path_options, "--nations-path"
    command = add_job(
        "returned-item-revenue",
        run_returned_item_revenue,
        *returns_path_options,
        "--output",
    )
    command.add_argument(
        "--ordered-after", type=require_date, help="yyyy-MM-dd, excluded"
    )

    command = add_job(
        "lapsed-customers",
        run_lapsed_customers,
        "--customers-path",
        "--orders-path",
        "--output",
    )
    command.add_argument(
        "--year", type=int, required=True, help="the year of a customer's last order"
    )

    add_job("late-suppliers", run_late_suppliers, *order_path_options, "--output")
    add_job("visitor-retention", run_retention, "--visits-path", "--output")

    web_path_options = "--documents-path", "--ranks-path", "--visits-path"
    command = add_job(
        "weblog-analysis", run_weblog_analysis, *web_path_options, "--output"
    )
    command.add_argument(
        "--keywords", nargs="+", help="substrings that a page must all hold"
    )
    command.add_argument("--rank-above", type=int)
    command.add_argument("--year", type=int, help="the year without visits")
    command.add_argument(
        "--escaped", action="store_true", help="the files use backslash escapes"
    )

    command = add_job("mine-baskets", run_mining, "--data-path", "--output")
    command.add_argument(
        "--threshold", type=float, help="the share of the baskets that must hold a set"
    )
    command.add_argument("--max-size", type=int, help="the largest set size")

    command = add_output_options(add_job("triangles", run_triangles, "--edges-path"))
    command.add_argument("--delimiter")

    add_job("import-lines", run_import_lines, "--text-path", "--output")

    command = add_output_options(add_job("report", run_report, "--data-dir"))
    command.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of the reports below"
    )
    command.epilog = describe_reports()

    command = add_job("stream", run_line_stream, "--inbox", "--path")
    command.add_argument("name", choices=_LINE_STREAMS)
    command.add_argument(
        "--every", help='keep running with a batch this often, such as "1 minute"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    try:
        with temporary_snapshots():
            options.pop("function")(build_session(), **options)
    except (FileExistsError, BadLineError) as error:
        raise SystemExit(f"tallymill: {error}") from error
