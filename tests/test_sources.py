from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymill.sources.delimited import (
    Dialect,
    parse_lines,
    read_delimited,
    write_delimited,
)
from tallymill.sources.layouts import (
    build_range_filter,
    with_file_positions,
    write_buckets,
    write_sorted,
)
from tallymill.sources.line_tables import read_numbered_lines
from tallymill.sources.literals import from_elements, generate_sequence
from tallymill.sources.quarantine import BadLineError
from tallymill.sources.store import DELETED, TableStore, TableSpec
from tallymill.sources.text import (
    print_records,
    read_lines,
    write_formatted,
    write_records,
)
from tests.support import (
    assert_rows_equal,
    make_lines_df,
    rows,
    settings,
    make_df,
    write_text_file,
    read_output_lines,
)

# Synthetic values that collide with delimiters, escape sequences and null markers.
EDGE_CASE_STRINGS = [
    *(
        "",
        " a ",
        None,
        "None",
        r"\N",
        "\\",
        "\\" + "u002c",
        'a,"b"',
        "a|;b",
        "|",
        "a\nb\r\n",
        "~#",
        "🌿→",
    ),
    "\N{BYTE ORDER MARK}x",
    "x" * 100_000,
]


@pytest.mark.parametrize(
    "dialect",
    [
        Dialect(),
        Dialect("|;", "~#"),
        Dialect("\t", "\r\n", terminated=True),
        Dialect("🌿", "→"),
    ],
)
def test_escaped_text_round_trips(spark, tmp_path, dialect):
    records = [(a, b) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS]
    df = make_df(spark, records, "a string, b string").repartition(20, "a")
    write_delimited(df, f"{tmp_path}/out", dialect)
    assert_rows_equal(
        read_delimited(spark, f"{tmp_path}/out", df.schema, dialect).strict(), records
    )


@pytest.mark.parametrize("delimiter", [",", "-", "."])
def test_typed_values_round_trip(spark, tmp_path, delimiter):
    schema = "a bigint, b tinyint, c double, d decimal(6,2), e boolean, f date, g timestamp_ntz, h binary"
    records = [
        (
            -(2**63),
            -1,
            1e-300,
            Decimal("-0.50"),
            True,
            date(1, 1, 1),
            datetime(2001, 2, 3, 4, 5, 6, 7),
            b"\0\n",
        ),
        (
            2**63 - 1,
            127,
            float("-inf"),
            Decimal("9999.99"),
            False,
            date(2000, 2, 29),
            datetime(1970, 1, 1),
            b"",
        ),
        (None,) * 8,
    ]
    write_delimited(
        make_df(spark, records, schema), f"{tmp_path}/out", Dialect(delimiter)
    )
    assert_rows_equal(
        read_delimited(spark, f"{tmp_path}/out", schema, Dialect(delimiter)).strict(),
        records,
    )


def test_raw_mode_writes_values_unescaped(spark, tmp_path):
    write_delimited(
        spark.sql("SELECT 'a,\"b', NULL, struct(1, 2)"),
        f"{tmp_path}/out",
        Dialect(escaped=False),
    )
    assert read_output_lines(tmp_path / "out") == ['a,"b,None,(1, 2)']


@pytest.mark.parametrize(
    "delimiters", [("", "\n"), (",", ",\n"), ("\\", "\n"), ("0", "\n")]
)
def test_dialect_rejects_ambiguous_delimiters(delimiters):
    with pytest.raises(ValueError):
        Dialect(*delimiters)


def test_writing_to_existing_path_requires_overwrite(spark, tmp_path):
    path = f"{tmp_path}/out"
    write_delimited(spark.range(20), path)
    with pytest.raises(FileExistsError):
        write_delimited(spark.range(1), path)
    assert len(read_output_lines(path)) == 20
    write_delimited(spark.range(1), path, overwrite=True)
    assert read_output_lines(path) == ["0"]


@pytest.mark.parametrize("is_staged", [False, True])
def test_every_line_is_accepted_or_rejected_with_a_reason(spark, is_staged):
    # Synthetic lines, most of them deliberately malformed.
    reason_by_line = {
        "1|2.5|1996-02-29||": None,
        "": "field_count",
        "1|2.5|1996-02-29|x": "field_count",
        "1|2.5|1996-02-29|x|y": "field_count",
        "1|2.5|1996-02-29|x||": "field_count",
        " 1|2.5|1996-02-29|x|": "bad_value",
        "+1|2.5|1996-02-29|x|": "bad_value",
        "|2.5|1996-02-29|x|": "bad_value",
        "3000000000|2.5|1996-02-29|x|": "bad_value",
        "1|2.555|1996-02-29|x|": "bad_value",
        "1|NaN|1996-02-29|x|": "bad_value",
        "1|2.5|1996-02-30|x|": "bad_value",
    }
    dialect = Dialect("|", escaped=False, terminated=True, null_text=None)
    parsed = parse_lines(
        make_lines_df(spark, reason_by_line),
        "a int, b decimal(14,2), c date, line string",
        dialect,
    )
    parsed = parsed.staged() if is_staged else parsed
    assert rows(parsed.accepted) == [(1, Decimal("2.50"), date(1996, 2, 29), "")]
    assert_rows_equal(
        parsed.rejected,
        [(i, *case) for i, case in enumerate(reason_by_line.items()) if case[1]],
    )
    with pytest.raises(BadLineError):
        parsed.strict()


def test_unselected_fields_are_not_validated(spark):
    lines = make_lines_df(spark, ["1,oops,3"])
    for fields in ("101", ["a", "c"]):
        assert rows(
            parse_lines(lines, "a int, b int, c int", fields=fields).accepted
        ) == [(1, 3)]
    with pytest.raises(ValueError):
        parse_lines(lines, "a int, b int, c int", fields="10")


def test_text_sources_and_sinks(spark, tmp_path, capsys):
    lines = read_lines(spark, write_text_file(tmp_path / "in", "é", "", "é"))
    assert rows(lines.select("line")) == [("",), ("é",), ("é",)]
    df = spark.sql("SELECT 'a' AS x, struct(1, NULL) AS y, 7 AS z")
    write_records(df, f"{tmp_path}/tuples", separator=",")
    write_formatted(df, "%03d: %s", [2, "x"], f"{tmp_path}/formatted")
    assert read_output_lines(tmp_path / "tuples") == ["(a,(1,None),7)"]
    assert read_output_lines(tmp_path / "formatted") == ["007: a"]
    print_records(df)
    print_records(spark.range(5), 2, to_error=True)
    truncation_notice = "Only the first 2 records are shown; there are more.\n"
    assert capsys.readouterr() == ("(a, (1, None), 7)\n", "0\n1\n" + truncation_notice)
    print_records(spark.range(250))
    assert capsys.readouterr() == ("".join(f"{n}\n" for n in range(250)), "")


def test_range_filter_covers_sparse_keys_with_few_ranges(spark):
    keys = make_df(
        spark,
        [(key,) for key in (-(2**63), -5, 2**53, 2**53 + 3, 2**63 - 1)],
        "k bigint",
    )
    condition = build_range_filter(keys, "k", -(2**63), 2**63 - 1, n_ranges=3)
    assert keys.where(condition).count() == 5 and condition.count("OR") == 2
    assert build_range_filter(keys.limit(0), "k", None, None) == "false"


def test_compaction_does_not_rewrite_compacted_rows_of_append_only_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallymill.sources.store._COMPACT_EVERY", 2)
    table_specs = {
        "log": TableSpec("id bigint", order=["id"]),
        "keyed": TableSpec("k int, v int", key=["k"]),
    }
    for n in range(5):
        with TableStore(spark, str(tmp_path), table_specs).commit() as write:
            write("log", spark.range(n, n + 1))
    store = TableStore(spark, str(tmp_path), table_specs)
    assert rows(store.read("log")) == [(n,) for n in range(5)]
    assert [folder.endswith("keyed.whole") for folder in store.obsolete_folders()] == [
        False,
        False,
        True,
    ]
    compacted_dirs = sorted(tmp_path.glob("*/log.pack"))
    assert [rows(spark.read.parquet(str(path))) for path in compacted_dirs] == [
        [(0,), (1,)],
        [(2,), (3,)],
    ]


def test_line_ids_increase_monotonically_across_files_and_splits(spark, tmp_path):
    files = {
        "a": [f"a{i}" for i in range(30)],
        "b": [f"b{i}" for i in range(900)],
        "c": ["", ""],
    }
    for name, lines in files.items():
        write_text_file(tmp_path / name, *lines)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = sorted(read_numbered_lines(spark, str(tmp_path)).collect())
    assert [row[1:] for row in actual] == [
        (f"file:{tmp_path}/{name}", line) for name in files for line in files[name]
    ]
    assert len({row.line_id for row in actual}) == len(actual)


def test_literal_tables(spark):
    assert rows(from_elements(spark, ["a", "b", "a"])) == [("a",), ("a",), ("b",)]
    pairs = from_elements(spark, [(1, ("x", 0.5)), (2**40, ("y", 1.0))], "id", "more")
    assert pairs.columns == ["id", "more"] and rows(pairs) == [
        (1, ("x", 0.5)),
        (2**40, ("y", 1.0)),
    ]
    assert_rows_equal(generate_sequence(spark, -1, 1), [(-1,), (0,), (1,)])
    with pytest.raises(ValueError):
        from_elements(spark, [])
    for mixed_type_values in ([1, "1"], [1, 1.0], [1, True], [(1, 2), (1, "2")]):
        with pytest.raises(TypeError):
            from_elements(spark, mixed_type_values)


def test_write_sorted_balances_files_when_most_sort_keys_tie(spark, tmp_path):
    df = spark.range(0, 3000, 1, 1).selectExpr(
        "id", "if(id % 3 = 0, id % 97, NULL) AS x"
    )
    table = write_sorted(df.select("x"), f"{tmp_path}/out", F.asc_nulls_last("x"), 5)
    assert table.count() == 3000
    table = write_sorted(
        df, f"{tmp_path}/out", F.asc_nulls_last("x"), 5, tiebreak="id", overwrite=True
    )
    actual = sorted(with_file_positions(table).collect())
    assert [row.row_no for row in actual] == list(range(1, 3001))
    assert [row.x for row in actual] == sorted(i % 97 for i in range(0, 3000, 3)) + [
        None
    ] * 2000
    file_nos = [row.file_no for row in actual]
    assert file_nos == sorted(file_nos) and all(
        300 < file_nos.count(file_no) < 900 for file_no in range(5)
    )


def test_write_buckets_assigns_each_key_to_one_bucket(spark, tmp_path):
    df = spark.range(500).selectExpr("id", "nullif(id % 50, 0) AS key")
    table = write_buckets(df, f"{tmp_path}/out", F.col("key") % 25, 4)
    assert rows(table.drop("bucket_no")) == rows(df)
    assert table.select(F.col("key") % 25, "bucket_no").distinct().count() == 26
    with pytest.raises(ValueError):
        write_buckets(df, f"{tmp_path}/other", [], 4)


TABLES = {
    "latest": TableSpec("k int, v string", key=["k"]),
    "sums": TableSpec("k int, n bigint", key=["k"], additive=True),
    "log": TableSpec("k int"),
}


def test_store_upserts_deletes_sums_and_appends_across_compactions(spark, tmp_path):
    for commit_no in range(18):
        with TableStore(spark, str(tmp_path), TABLES).commit() as write:
            write(
                "latest",
                spark.sql(
                    f"SELECT {commit_no % 3} AS k, 'v{commit_no}' AS v, {commit_no == 15} AS {DELETED}"
                ),
            )
            if commit_no % 5 == 0:
                write("sums", spark.sql("SELECT int(NULL) AS k, 2L AS n"))
                write("log", spark.sql(f"SELECT {commit_no} AS k"))
    store = TableStore(spark, str(tmp_path), TABLES)
    assert store.n_commits == 18
    assert rows(store.read("latest")) == [(1, "v16"), (2, "v17")]
    assert rows(store.read("sums")) == [(None, 8)]
    assert_rows_equal(store.read("log"), [(0,), (5,), (10,), (15,)])
    obsolete = store.obsolete_folders()
    assert len(obsolete) == 15
    assert not any(
        folder in path
        for folder in obsolete
        for name in TABLES
        for path in store.read(name).inputFiles()
    )


def test_failed_commit_leaves_store_unchanged(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), TableStore(
        spark, str(tmp_path), TABLES
    ).commit() as write:
        write("log", spark.sql("SELECT 1 AS k"))
        raise ZeroDivisionError
    store = TableStore(spark, str(tmp_path), TABLES)
    assert store.n_commits == 0 and rows(store.read("log")) == []
    with store.commit() as write:
        write("log", spark.sql("SELECT 2 AS k"))
    assert (
        rows(TableStore(spark, str(tmp_path), TABLES).read("log"))
        == rows(store.read("log"))
        == [(2,)]
    )
