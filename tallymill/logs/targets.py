"""Extract paths, routes and query parameters from request URLs using pluggable Python functions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote_to_bytes

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.callbacks.mapping import computed_column, flat_map_records, map_records
from tallymill.callbacks.records import Record
from tallymill.functions.urls import request_url
from tallymill.logs.parsing import extract_urls

_DIGITS = re.compile("[0-9]+")


def percent_decode(path: str) -> str | None:
    """Decode one level of percent-encoding, or return None if the result is not valid UTF-8."""
    try:
        return unquote_to_bytes(path).decode() if "%" in path else path
    except UnicodeDecodeError:
        return None


def route_template(url: str) -> str:
    """Return the URL's path with each run of digits replaced by ``#``."""
    return _DIGITS.sub("#", url.partition("?")[0])


def decode_paths(
    lines: DataFrame, decode: Callable[[str], str | None] = percent_decode
) -> DataFrame:
    """Return ``line_id, raw_path, decoded_path`` for every line. Both paths are null if it has no URL."""

    def extract_paths(request: Record) -> Record:
        if not request.url:
            return request.line_id, None, None
        path = request.url.partition("?")[0]
        return request.line_id, path, decode(path)

    urls = lines.select("line_id", request_url("line").alias("url"))
    return map_records(
        urls, extract_paths, "line_id bigint, raw_path string, decoded_path string"
    )


def count_routes(
    lines: DataFrame, route_fn: Callable[[str], str] = route_template
) -> DataFrame:
    """Return ``route, hits, n_urls, first_line_id``. ``route_fn`` runs once per distinct URL, not per line."""
    urls = extract_urls(lines, carry=["line_id"]).groupBy("url")
    urls = urls.agg(F.expr("count(*) AS hits"), F.expr("min(line_id) AS line_id"))
    return (
        urls.withColumn("route", computed_column(urls, route_fn, "string", "url"))
        .groupBy("route")
        .agg(
            F.expr("sum(hits) AS hits"),
            F.expr("count(*) AS n_urls"),
            F.expr("min(line_id) AS first_line_id"),
        )
    )


def extract_query_parameters(lines: DataFrame) -> DataFrame:
    """Return one row per query string parameter, without decoding. The value is null if there is no ``=``."""

    def parse_query_string(request: Record) -> Iterator[Record]:
        params = filter(None, request.url.partition("?")[2].split("&"))
        for param_no, param in enumerate(params, 1):
            name, has_value, value = param.partition("=")
            yield request.line_id, param_no, name, value if has_value else None

    urls = extract_urls(lines.where("contains(line, '?')"), carry=["line_id"])
    schema = "line_id bigint, param_no int, param_name string, param_value string"
    return flat_map_records(urls, parse_query_string, schema)
