"""Data quality checks on the order exports: malformed lines, duplicate keys and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import aggregate
from tallymill.operators.joins import lookup_join
from tallymill.operators.relational import union_all
from tallymill.orders.exports import CUSTOMERS, LINE_ITEMS, NATIONS, ORDERS, Export
from tallymill.plans.snapshot import Snapshot, create_snapshots
from tallymill.sources.quarantine import REASON_COLUMN
from tallymill.sources.tables import write_table


@dataclass(frozen=True)
class _ExportKeys:
    export: Export
    key: str
    subkey: str = "0L"
    parent_table: str | None = None
    parent_key: str = "NULL"


_KEYS = (
    _ExportKeys(NATIONS, "nationkey"),
    _ExportKeys(
        CUSTOMERS, "custkey", parent_table=NATIONS.name, parent_key="nationkey"
    ),
    _ExportKeys(ORDERS, "orderkey", parent_table=CUSTOMERS.name, parent_key="custkey"),
    _ExportKeys(
        LINE_ITEMS,
        "orderkey",
        "linenumber",
        parent_table=ORDERS.name,
        parent_key="orderkey",
    ),
)
TABLE_NAMES = tuple(keys.export.name for keys in _KEYS)

_LINE = ["table_name", "line_id"]
_FILTER_WORDS = 1 << 20


def validate_lines(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, line_id, verdict`` for every line of the four exports, plus ``line`` if it is malformed.

    The verdict is the first match among "field_count", "bad_value", "repeated_key" (an earlier well-formed
    line has the same key), "orphan" (no well-formed line of the parent table matches the foreign key) and "ok".
    """
    lines = Snapshot(
        union_all(
            *[_extract_line_keys(keys, exports[keys.export.name]) for keys in _KEYS]
        )
    ).df
    valid_lines = lines.where("reason IS NULL")
    primary_key = ["table_name", "key", "subkey"]
    foreign_key = ["parent_table", "parent_key"]
    is_parent = F.col("table_name").isin(
        [keys.parent_table for keys in _KEYS if keys.parent_table]
    )
    duplicate_keys, parent_keys = create_snapshots(
        aggregate(
            valid_lines,
            primary_key,
            first_line_id=F.min("line_id"),
            n_lines=F.count("*"),
        ).where("n_lines > 1"),
        valid_lines.where(is_parent)
        .select("table_name", "key", F.lit(True))
        .toDF(*foreign_key, "has_parent")
        .distinct(),
    )
    joined_df = lookup_join(
        lookup_join(lines, duplicate_keys, primary_key, "left"),
        parent_keys,
        foreign_key,
        "left",
        skewed_like=lines,
    )
    return joined_df.selectExpr(
        "table_name",
        "line_id",
        """CASE WHEN reason IS NOT NULL THEN reason
                WHEN line_id > first_line_id THEN 'repeated_key'
                WHEN parent_table IS NOT NULL AND has_parent IS NULL THEN 'orphan'
                ELSE 'ok' END AS verdict""",
        "line",
    )


def audit_exports(exports: Mapping[str, DataFrame], findings_path: str) -> DataFrame:
    """Write every line that fails validation, with its verdict, overwriting previous findings.

    Returns the summary ``table_name, verdict, n_lines, first_line_id``.
    """
    verdicts = Snapshot(validate_lines(exports)).df
    tagged_exports = [
        exports[name].select(F.lit(name).alias("table_name"), "line_id", "line")
        for name in TABLE_NAMES
    ]
    raw_lines = union_all(*tagged_exports)
    findings_without_text = Snapshot(
        verdicts.where("verdict != 'ok' AND line IS NULL").drop("line")
    )
    if findings_without_text.fits_broadcast:
        enriched_findings = lookup_join(raw_lines, findings_without_text, _LINE)
    else:
        enriched_findings = _probably_among(raw_lines, findings_without_text.df).join(
            findings_without_text.df.hint("merge"), _LINE
        )
    write_table(
        enriched_findings.unionByName(verdicts.where("line IS NOT NULL")),
        findings_path,
        overwrite=True,
    )
    return aggregate(
        verdicts,
        ["table_name", "verdict"],
        n_lines=F.count("*"),
        first_line_id=F.min("line_id"),
    )


def _probably_among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prefilter ``texts`` to the lines in ``wanted`` with a fixed-size Bloom-style filter.

    The bitmap is broadcast, so ``texts`` is not shuffled. The result may include false positives.
    """
    word_index = f"pmod(xxhash64(table_name, line_id), {_FILTER_WORDS})"
    bit_mask = "shiftleft(1L, pmod(hash(table_name, line_id), 64))"
    bitmap = wanted.groupBy(F.expr(f"{word_index} AS word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    return texts.join(
        F.broadcast(bitmap),
        F.expr(f"word = {word_index} AND bits & {bit_mask} != 0"),
        "left_semi",
    )


def _extract_line_keys(keys: _ExportKeys, lines: DataFrame) -> DataFrame:
    parsed = keys.export.parse(lines, carry=["line_id", "line"])
    return parsed.checked.select(*parsed.fields, REASON_COLUMN).select(
        F.lit(keys.export.name).alias("table_name"),
        "line_id",
        F.col(REASON_COLUMN).alias("reason"),
        F.expr(f"if({REASON_COLUMN} IS NULL, NULL, line) AS line"),
        F.expr(f"{keys.key} AS key"),
        F.expr(f"{keys.subkey} AS subkey"),
        F.lit(keys.parent_table).cast("string").alias("parent_table"),
        F.expr(f"bigint({keys.parent_key}) AS parent_key"),
    )
