"""Schemas of the pipe-delimited order exports, and helpers to load them into typed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from tallymill.plans.concurrency import run_together
from tallymill.sources.delimited import Dialect, parse_lines, read_delimited
from tallymill.sources.quarantine import JobResult, ParseResult, write_quarantine
from tallymill.sources.tables import write_table

EXPORT_DIALECT = Dialect(
    "|", escaped=False, terminated=True, null_text=None, max_integer_digits=18
)
REPORT_DIALECT = Dialect("|", escaped=False, null_text=None)


@dataclass(frozen=True)
class Export:
    """An export's schema and the fields a job validates and selects from it (all by default)."""

    name: str
    schema: str
    fields: str | Sequence[str] | None = None

    def only(self, fields: str | Sequence[str]) -> Export:
        """Return a copy restricted to the given fields, specified by name or as a mask."""
        return replace(self, fields=fields)

    def read(self, spark: SparkSession, path: str) -> ParseResult:
        """Read and parse the export files at ``path``."""
        return read_delimited(spark, path, self.schema, EXPORT_DIALECT, self.fields)

    def parse(self, lines: DataFrame, carry: Sequence[str] = ()) -> ParseResult:
        """Parse a batch or streaming DataFrame of raw lines."""
        return parse_lines(lines, self.schema, EXPORT_DIALECT, self.fields, carry)


# Schemas of the four exports, in TPC-H column order.
NATIONS = Export(
    "nation_tbl", "nationkey bigint, name string, regionkey bigint, remark string"
)
CUSTOMERS = Export(
    "customer_tbl",
    "custkey bigint, name string, address string, nationkey bigint, phone string, "
    "acctbal decimal(14,2), mktsegment string, remark string",
)
ORDERS = Export(
    "orders_tbl",
    "orderkey bigint, custkey bigint, orderstatus string, totalprice decimal(14,2), orderdate date, "
    "orderpriority string, clerk string, shippriority bigint, remark string",
)
LINE_ITEMS = Export(
    "lineitem_tbl",
    "orderkey bigint, partkey bigint, suppkey bigint, linenumber bigint, quantity bigint, "
    "extendedprice decimal(14,2), discount decimal(14,2), tax decimal(14,2), "
    "returnflag string, linestatus string, shipdate date, commitdate date, receiptdate date, "
    "shipinstruct string, shipmode string, remark string",
)


def read_exports(
    spark: SparkSession,
    exports: Sequence[Export],
    paths: Sequence[str],
    filters: Mapping[str, Column],
) -> dict[str, ParseResult]:
    """Read and parse each export's files. Valid rows that fail their export's filter are dropped at the scan."""
    parsed = {
        export.name: export.read(spark, path)
        for export, path in zip(exports, paths, strict=True)
    }
    return parsed | {
        name: parsed[name].keeping(condition) for name, condition in filters.items()
    }


def load_export(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    schema: str = LINE_ITEMS.schema,
    dialect: Dialect = EXPORT_DIALECT,
    *,
    strict: bool = False,
) -> JobResult:
    """Parse raw lines (``line_id, line``), write the valid ones to a typed table and quarantine the rest.

    Both outputs are overwritten. In ``strict`` mode, a malformed line raises BadLineError before either
    output is modified.
    """
    parsed = parse_lines(lines, schema, dialect, carry=["line_id"])
    valid_df = parsed.strict() if strict else parsed.accepted
    table, n_rejected = run_together(
        lines.sparkSession,
        lambda: write_table(valid_df, table_path, overwrite=True),
        lambda: write_quarantine(parsed.rejected, quarantine_path, overwrite=True),
    )
    return JobResult(table, n_rejected)
