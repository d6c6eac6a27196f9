"""Registry and runner for the named queries in each package."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.baskets import queries as baskets
from tallymill.graphs import queries as graphs
from tallymill.logs import queries as logs
from tallymill.orders import queries as orders
from tallymill.sources.tables import write_table
from tallymill.sources.text import print_records, require_one_destination
from tallymill.text import queries as text
from tallymill.web import queries as web

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f"{module.__name__.split('.')[1]}.{name}": function
    for module in (baskets, graphs, logs, orders, text, web)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe_reports() -> str:
    """Return one line per report with its name and description."""
    return "\n".join(
        f"{name:34} {inspect.getdoc(report)}" for name, report in REPORTS.items()
    )


def run_report(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    preview: int | None = None,
) -> None:
    """Run a named report on a directory of Parquet tables.

    Writes the result as Parquet, or prints up to ``preview`` rows with a notice if the result is
    truncated. Fails if the output already exists.
    """
    require_one_destination(output, preview)
    result = REPORTS[name](spark, data_dir)
    if output is None:
        print_records(result, preview)
    else:
        write_table(result, output)
