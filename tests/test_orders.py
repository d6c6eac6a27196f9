"""Tests for the order jobs. All export lines in this file are synthetic, and some are intentionally malformed."""

from datetime import date

import pytest

from tallymill.orders import affinities, audit, delivery, revenue, supply
from tallymill.orders.audit import audit_exports
from tallymill.orders.customers import run_lapsed_customers
from tallymill.orders.exports import load_export
from tallymill.sources.delimited import Dialect
from tallymill.sources.quarantine import BadLineError
from tests.support import (
    assert_rows_equal,
    make_line_item,
    make_lines_df,
    make_order_line,
    rows,
    make_df,
    write_text_file,
    read_output_lines,
)


def make_customer_line(customer_key, segment="AUTOMOBILE", nation=1, name="Ann"):
    return f'{customer_key}|{name}|1 "Elm" St|{nation}|000|-1.50|{segment}||'


def test_order_revenue_job(spark, tmp_path):
    orders = [
        make_order_line(1),
        make_order_line(2, status="O"),
        make_order_line(3),
        make_order_line(5),
        make_order_line(5, day="unchecked"),
    ]
    line_items = [
        make_line_item(1, 10, "1996-01-01"),
        make_line_item(1, 20, "1996-01-02"),
        make_line_item(1, 40.25, "1996-12-31"),
        make_line_item(2, 80),
        make_line_item(3, 160, "1997-01-01"),
        make_line_item(4, 320),
        make_line_item(5, 7, discount="unchecked"),
        make_line_item(5, "12,50"),
    ]
    input_paths = write_text_file(
        tmp_path / "orders", *orders, "cut|"
    ), write_text_file(tmp_path / "items", *line_items)
    output_path = f"{tmp_path}/out"
    assert (
        revenue.run_order_revenue(
            spark, *input_paths, "F", "1996-01-01", "1996-12-31", output_path
        )
        == 2
    )
    assert sorted(read_output_lines(output_path)) == ["(1,60.25)", "(5,14.0)"]
    rejected_df = spark.read.parquet(f"{output_path}_rejected").select(
        "input", "line", "reason"
    )
    assert rows(rejected_df) == [
        ("lineitem_tbl", line_items[-1], "bad_value"),
        ("orders_tbl", "cut|", "field_count"),
    ]

    with pytest.raises(FileExistsError):
        revenue.run_order_revenue(
            spark, *input_paths, "F", "1996-01-01", "1996-12-31", output_path
        )
    for invalid_args in (
        ["", "1996-01-01", "1996-12-31"],
        ["F", "1996-02-30", "1996-12-31"],
        ["F", "1996-01-01", None],
    ):
        with pytest.raises(ValueError):
            revenue.run_order_revenue(
                spark, *input_paths, *invalid_args, f"{tmp_path}/other"
            )


def test_shipping_priority_job_preserves_join_fan_out_from_duplicates(
    spark, tmp_path, any_scale
):
    customers = [
        make_customer_line(1),
        make_customer_line(1),
        make_customer_line(2, "automobile"),
    ]
    orders = [make_order_line(key) for key in range(30)] + [
        make_order_line(30, 2),
        make_order_line(31, day="1995-03-12"),
    ]
    line_items = [make_line_item(key, 100, "1995-03-13") for key in (0, 0, 30, 31)] + [
        make_line_item(1, 100, "1995-03-12")
    ]
    write_text_file(tmp_path / "out/part-old", "stale")
    input_paths = [
        write_text_file(tmp_path / name, *lines)
        for name, lines in zip("abc", (customers, orders * 3, line_items))
    ]
    assert revenue.run_shipping_priority(spark, *input_paths, f"{tmp_path}/out") == 0
    assert read_output_lines(tmp_path / "out") == ["0|1080.0|1995-01-01|0"]


def test_returned_item_job_reports_full_revenue_for_each_duplicate_customer(
    spark, tmp_path, any_scale
):
    customers = [
        make_customer_line(1),
        make_customer_line(1, name=""),
        make_customer_line(2, nation=9),
        make_customer_line(3),
    ]
    orders = [
        make_order_line(1),
        make_order_line(2),
        make_order_line(3, day="1990-12-31"),
        make_order_line(4, 2),
        make_order_line(5, 3),
    ]
    line_items = [make_line_item(key, 100) for key in (1, 2, 3, 4)] + [
        make_line_item(5, 100, flag="r")
    ]
    nations = ["1|Ur|x||"]
    input_paths = [
        write_text_file(tmp_path / name, *lines)
        for name, lines in zip("abcd", (customers, orders, line_items, nations))
    ]
    assert (
        revenue.run_returned_item_revenue(spark, *input_paths, f"{tmp_path}/out") == 0
    )
    assert sorted(read_output_lines(tmp_path / "out")) == [
        '1|Ann|1 "Elm" St|Ur|-1.5|180.0',
        '1||1 "Elm" St|Ur|-1.5|180.0',
    ]


def test_load_export_overwrites_table_and_quarantine_unless_strict_mode_fails(
    spark, tmp_path
):
    load_args = (
        f"{tmp_path}/table",
        f"{tmp_path}/quarantine",
        "n int, s string",
        Dialect(";"),
    )
    load_export(make_lines_df(spark, ["7;old", "old"]), *load_args)
    result = load_export(make_lines_df(spark, ["1;", "x;y"]), *load_args)
    with pytest.raises(BadLineError):
        load_export(make_lines_df(spark, ["2;a", "bad"]), *load_args, strict=True)
    assert rows(result.rows) == [(0, 1, "")] and result.n_rejected == 1
    assert rows(spark.read.parquet(load_args[1])) == [(1, "x;y", "bad_value")]


def test_audit_reports_first_failed_check_per_line(spark, tmp_path, any_scale):
    cases = {
        "nation_tbl": [("1|Ur|0||", "ok"), ("2|Uz|x||", "bad_value")],
        "customer_tbl": [
            (make_customer_line(1), "ok"),
            (make_customer_line(2, nation=2), "orphan"),
            ("", "field_count"),
        ],
        "orders_tbl": [
            (make_order_line(1, day="x"), "bad_value"),
            (make_order_line(1, 2), "ok"),
            *[(make_order_line("01", 99), "repeated_key")] * 20,
            (make_order_line(2, 99), "orphan"),
        ],
        "lineitem_tbl": [
            (make_line_item(2), "ok"),
            (make_line_item(2), "repeated_key"),
            (make_line_item(3), "orphan"),
        ],
    }
    exports = {
        name: make_lines_df(spark, [line for line, _ in lines])
        for name, lines in cases.items()
    }
    summary_df = audit_exports(exports, f"{tmp_path}/findings")
    findings_df = spark.read.parquet(f"{tmp_path}/findings").select(
        "table_name", "line_id", "line", "verdict"
    )
    all_cases = [
        (name, i, *case)
        for name, lines in cases.items()
        for i, case in enumerate(lines)
    ]
    assert_rows_equal(findings_df, [case for case in all_cases if case[3] != "ok"])
    assert ("orders_tbl", "repeated_key", 20, 2) in rows(summary_df)
    assert sum(row.n_lines for row in summary_df.collect()) == len(all_cases)


def test_supply_grid_has_a_row_for_every_nation_and_part(spark, any_scale):
    line_items_df = spark.sql(
        "VALUES (1, 1, 2D), (1, 1, NULL), (1, 2, 5D), (NULL, 1, 5D)"
    )
    line_items_df = line_items_df.toDF("l_partkey", "l_suppkey", "l_quantity")
    suppliers_df = spark.sql("VALUES (1, 0), (2, NULL) AS t(s_suppkey, s_nationkey)")
    grid_df = supply.build_supply_grid(
        spark.range(2).toDF("n_nationkey"),
        spark.range(2).toDF("p_partkey"),
        suppliers_df,
        line_items_df,
    )
    assert rows(grid_df) == [
        (0, 0, 0, 0.0),
        (0, 1, 2, 2.0),
        (1, 0, 0, 0.0),
        (1, 1, 0, 0.0),
    ]


def test_returned_part_triangles_can_span_multiple_orders(spark, any_scale):
    parts_by_order = [
        [1, 2, 2],
        [1, 2],
        [1, 2],
        [2, 3],
        [2, 3],
        [1, 3, None],
        [1, 3],
        [3, 4, 5],
        [3, 6],
    ]
    returned_items = [
        (order_key, part, "R")
        for order_key, parts in enumerate(parts_by_order)
        for part in parts
    ]
    line_items_df = make_df(
        spark,
        [*returned_items, (8, 5, "N")],
        "l_orderkey bigint, l_partkey bigint, l_returnflag string",
    )
    assert rows(affinities.find_returned_part_triangles(line_items_df)) == [
        (1, 2, 3, 2),
        (3, 4, 5, 1),
    ]


def make_line_item_line(
    order_key, supplier_key=1, part_key=1, shipped=1, committed=10, received=10
):
    date_fields = "|".join(
        f"1996-06-{day:02}" for day in (shipped, committed, received)
    )
    return (
        f"{order_key}|{part_key}|{supplier_key}|1|1|1|0|0|N|F|{date_fields}|NONE|ROAD||"
    )


@pytest.mark.parametrize(
    "job", ["order_revenue", "shipping_priority", "returned_item_revenue"]
)
def test_only_matching_and_rejected_lines_are_staged(spark, tmp_path, written, job):
    customers_path = write_text_file(tmp_path / "customers", make_customer_line(1))
    orders_path = write_text_file(tmp_path / "orders", make_order_line(1), "cut")
    line_items_path = write_text_file(
        tmp_path / "items",
        make_line_item(1),
        "cut",
        *[make_line_item(1, day="1990-01-01", flag="N")] * 50,
    )
    args_by_job = {
        "order_revenue": (
            orders_path,
            line_items_path,
            "F",
            "1996-01-01",
            "1996-12-31",
        ),
        "shipping_priority": (customers_path, orders_path, line_items_path),
        "returned_item_revenue": (
            customers_path,
            orders_path,
            line_items_path,
            write_text_file(tmp_path / "nations", "1|Ur|0||"),
        ),
    }
    assert (
        getattr(revenue, f"run_{job}")(spark, *args_by_job[job], f"{tmp_path}/out") == 2
    )
    assert len(read_output_lines(tmp_path / "out")) == 1
    assert all(table.n_rows <= 2 and "_source" in table.df.columns for table in written)


def test_audit_shuffles_raw_lines_only_for_findings(
    spark, tmp_path, cluster_scale, monkeypatch
):
    prefiltered_dfs = []
    original_prefilter = audit._probably_among
    monkeypatch.setattr(
        audit,
        "_probably_among",
        lambda *args: prefiltered_dfs.append(original_prefilter(*args))
        or prefiltered_dfs[-1],
    )
    nations = [f"{key}|Ur|0||" for key in [*range(500), 7, 8]] + ["cut"]
    exports = {
        name: make_lines_df(spark, nations if name == "nation_tbl" else [])
        for name in audit.TABLE_NAMES
    }
    audit_exports(exports, f"{tmp_path}/findings")
    assert [df.count() for df in prefiltered_dfs] == [2] and spark.read.parquet(
        f"{tmp_path}/findings"
    ).count() == 3


def test_lapsed_customers_have_last_order_in_given_year(spark, tmp_path):
    customers = [make_customer_line(key) for key in (1, "01", 2, 3, 4)] + [
        make_customer_line(5, name=""),
        "cut",
    ]
    order_dates = [
        (1, "1996-01-01"),
        (1, "1996-12-31"),
        (1, "1990-01-01"),
        (2, "1996-05-05"),
        (2, "1997-01-01"),
    ]
    order_dates += [(3, "1995-12-31"), (5, "1996-05-05"), (5, "1997-02-30")]
    orders = [
        make_order_line("unchecked", customer_key, day=order_date)
        for customer_key, order_date in order_dates
    ]
    input_paths = write_text_file(tmp_path / "customers", *customers), write_text_file(
        tmp_path / "orders", *orders
    )
    assert run_lapsed_customers(spark, *input_paths, 1996, f"{tmp_path}/out") == 2
    assert sorted(read_output_lines(tmp_path / "out")) == [
        "1|Ann|-1.5|AUTOMOBILE"
    ] * 2 + ["5||-1.5|AUTOMOBILE"]


def test_supplier_is_solely_late_only_if_other_suppliers_are_on_time(
    spark, tmp_path, any_scale
):
    orders = [
        make_order_line(1),
        make_order_line(1, status="O"),
        make_order_line(2),
        make_order_line(3),
        make_order_line(4, status="f"),
    ]
    late_items = [
        make_line_item_line(*pair, received=11)
        for pair in [(1, 7), (2, 7), (2, 8), (3, 7), (4, 7)]
    ]
    line_items = (
        late_items * 10
        + [make_line_item_line(*pair) for pair in [(1, 7), (1, 8), (1, 9), (4, 8)]]
        + [make_line_item_line(3, "x")]
    )
    input_paths = write_text_file(tmp_path / "orders", *orders), write_text_file(
        tmp_path / "items", *line_items
    )
    assert delivery.run_late_suppliers(spark, *input_paths, f"{tmp_path}/out") == 1
    assert sorted(read_output_lines(tmp_path / "out")) == [
        "7|2|2|1",
        "8|2|1|0",
        "9|1|0|0",
    ]


@pytest.mark.parametrize("combinable", [False, True])
def test_overlapping_shipments_merge_into_one_transit_period(spark, combinable):
    intervals = [(1, 3), (5, 9), (6, 7), (3, 5), (10, 10), (10, 10), (12, 8)]
    lines_df = make_lines_df(
        spark,
        [
            make_line_item_line(1, shipped=start, received=end)
            for start, end in intervals
        ],
    ).repartition(3)
    periods_df = delivery.compute_transit_periods(
        delivery.TRANSIT_INPUT.parse(lines_df).accepted, combinable=combinable
    )
    assert_rows_equal(
        periods_df,
        [
            (1, date(1996, 6, 1), date(1996, 6, 9), 4),
            (1, date(1996, 6, 10), date(1996, 6, 10), 2),
        ],
    )
