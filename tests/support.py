"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.plans import limits

# Force small tables through the large-scale code paths: non-broadcast joins, salting and tiling.
CLUSTER_SCALE_CONF = {
    limits.BROADCAST_BYTES: "0",
    limits.HOT_KEY_ROWS: "10",
    limits.TILE_SIZE: "6",
}

LOG_START = datetime(2011, 2, 22)


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, directory: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``directory`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps as naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_records(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def sort_records(records: Iterable[Sequence]) -> list[tuple]:
    """Sort records as tuples, using a key that tolerates nulls and floating-point error."""

    def sort_key(record: tuple) -> tuple:
        non_float_reprs = [
            repr(value) for value in record if not isinstance(value, float)
        ]
        return non_float_reprs, [value for value in record if isinstance(value, float)]

    return sorted(map(tuple, records), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles with a tolerance."""
    actual = rows(actual)
    expected = sort_records(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, directory: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, directory)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows_equal(actual, rows(expected))


def read_output_lines(directory: Path | str) -> list[str]:
    """Read the lines of all part files in ``directory``, ordered by file name."""
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def write_text_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def make_df(
    spark: SparkSession, records: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so that scanning it does not start Python workers."""
    spark_schema = StructType.fromDDL(schema)
    structs = pa.array(list(records), pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(structs), spark_schema)


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return make_df(spark, enumerate(lines), "line_id bigint, line string")


def log_line(
    seconds: int = 0, url: str = "/a", host: str = "h", status: int = 200
) -> str:
    """Build a synthetic access log line timestamped ``seconds`` after ``LOG_START``."""
    timestamp = LOG_START + timedelta(seconds=seconds)
    return f'{host} - - [{timestamp:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" {status} 10'


def make_order_line(
    order_key: int | str,
    customer_key: int = 1,
    status: str = "F",
    day: str = "1995-01-01",
) -> str:
    """Build a synthetic line in the orders export format."""
    return f"{order_key}|{customer_key}|{status}|1.00|{day}|LOW|Desk|0||"


def make_line_item(
    order_key: int,
    price: float | str = 1,
    day: str = "1996-06-01",
    discount: str = "0.1",
    flag: str = "R",
) -> str:
    """Build a synthetic line in the line item export format."""
    return f"{order_key}|1|1|1|1|{price}|{discount}|0|{flag}|F|{day}|{day}|{day}|NONE|ROAD||"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[str, int, int]]:
    """Execute ``df`` and return the partitioning, records written and bytes written for each shuffle."""
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            write_metrics = [
                node.metrics().apply(f"shuffle{unit}Written").value()
                for unit in ("Records", "Bytes")
            ]
            shuffles.append((node.outputPartitioning().toString(), *write_metrics))
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return shuffles


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict | list):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return value


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]
