"""Read and write plain UTF-8 text with one record per line. Each output is a directory of part files."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import Fields, resolve
from tallymill.functions.rendering import render_record
from tallymill.sources.tables import create_writer


def read_lines(
    spark: SparkSession, path: str | Sequence[str], line_delimiter: str | None = None
) -> DataFrame:
    """Read each ``line`` of text with its source ``file``. Lines end at LF, CR or CRLF by default."""
    paths = path if isinstance(path, str) else list(path)
    return spark.read.text(paths, lineSep=line_delimiter).selectExpr(
        "_metadata.file_path AS file", "value AS line"
    )


def write_lines(
    df: DataFrame,
    line_expr: Column,
    path: str,
    *,
    line_delimiter: str = "\n",
    overwrite: bool = False,
) -> None:
    """Write ``line_expr`` for each row as text. If ``df`` is sorted, the part file names follow its order."""
    create_writer(df.select(line_expr), path, overwrite).text(
        path, lineSep=line_delimiter
    )


def write_records(
    df: DataFrame, path: str, *, separator: str = ", ", overwrite: bool = False
) -> None:
    """Write each row as a tuple such as ``(a, (b, c))``."""
    write_lines(df, render_record(df, separator), path, overwrite=overwrite)


def write_formatted(
    df: DataFrame, template: str, fields: Fields, path: str, *, overwrite: bool = False
) -> None:
    """Write each row's fields formatted with a printf-style template."""
    write_lines(
        df, F.format_string(template, *resolve(df, fields)), path, overwrite=overwrite
    )


def print_records(
    df: DataFrame, preview: int | None = None, *, to_error: bool = False
) -> None:
    """Print each row as a tuple to stdout or stderr, fetching one partition at a time.

    Intended for reports; write large tables to files instead. If ``preview`` is set, at most that many
    rows are printed without fetching the full result, and a notice goes to stderr if there are more.
    """
    lines = df.select(render_record(df))
    stream = sys.stderr if to_error else sys.stdout
    for index, (line,) in enumerate(
        lines.toLocalIterator() if preview is None else lines.take(preview + 1)
    ):
        if index == preview:
            print(
                f"Only the first {preview} records are shown; there are more.",
                file=sys.stderr,
            )
        else:
            print(line, file=stream)


def require_one_destination(output_path: str | None, preview: int | None) -> None:
    """Raise ValueError unless exactly one of ``output_path`` and ``preview`` is set."""
    if (output_path is None) == (preview is None):
        raise ValueError("Give either an output path or a number of rows to preview.")
