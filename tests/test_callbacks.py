import itertools
import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymill.callbacks.aggregating import Aggregate, aggregate_with, min_of, row_count
from tallymill.callbacks.mapping import (
    computed_column,
    filter_records,
    flat_map_records,
    map_pairs,
    map_partitions,
    map_records,
    map_with_context,
)
from tallymill.callbacks.reducing import (
    aggregate_field,
    co_group,
    reduce_all,
    reduce_as_one_group,
    reduce_by_key,
    reduce_groups,
)
from tallymill.operators.aggregates import deduplicate_by_key
from tallymill.operators.joins import join_pairs
from tallymill.operators.partitioning import partition_by_hash
from tallymill.operators.products import cross_join
from tallymill.plans import limits
from tallymill.plans.sizing import measure_size
from tests.support import assert_rows_equal, rows, settings, make_df


@pytest.fixture(autouse=True)
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups span multiple batches."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield


def test_records_round_trip_through_python(spark):
    schema = (
        "n bigint, x double, s string, d date, m decimal(5,2), b binary, flag boolean, "
        "nested struct<a: int, b: array<string>>, `class` array<struct<a: bigint>>"
    )
    records = [
        (
            2**63 - 1,
            math.nan,
            "é",
            date(1, 1, 1),
            Decimal("1.50"),
            b"\0",
            True,
            (None, ("a", None)),
            ((1,), None),
        ),
        (None,) * 9,
        (-1, -0.5, "", date(9999, 12, 31), Decimal("0.00"), b"", False, (1, None), ()),
    ] * 2
    df = make_df(spark, records, schema).coalesce(1)
    assert_rows_equal(map_records(df, lambda record: record, schema), records)


def test_callbacks_support_named_and_positional_fields_and_scalars(spark):
    df = spark.sql("SELECT 2 AS a, named_struct('c', 5) AS b")
    assert rows(map_records(df, lambda r: r.a * r[1].c, "x int")) == [(10,)]
    assert rows(
        flat_map_records(spark.range(3), lambda n: [(n, "x")] * n, "n bigint, s string")
    ) == [
        (1, "x"),
        (2, "x"),
        (2, "x"),
    ]


def test_map_partitions_calls_function_once_per_partition(spark):
    assert rows(
        map_partitions(
            spark.range(0, 20, 1, 2), lambda values: [sum(values)], "n bigint"
        )
    ) == [(145,), (45,)]


def test_filter_predicate_receives_selected_fields_or_full_record(spark):
    df = spark.sql("VALUES (1, 'a'), (2, NULL), (3, '') AS t(n, s)")
    assert rows(filter_records(df, lambda s: s, "s")) == [(1, "a")]
    assert rows(filter_records(df, lambda record: record.n == 2)) == [(2, None)]


def test_computed_column_as_group_join_deduplication_and_partition_key(spark):
    df = spark.range(9)
    key = computed_column(df, lambda n: "abc"[n % 3], "string")
    assert rows(df.groupBy(key).count()) == [("a", 3), ("b", 3), ("c", 3)]
    assert join_pairs(df, spark.sql("SELECT 'b'"), key, 0).count() == 3
    assert rows(deduplicate_by_key(df, key, "id")) == [(0,), (1,), (2,)]
    partitioned_df = partition_by_hash(df, key, 5).select(
        F.col("id") % 3, F.spark_partition_id()
    )
    assert partitioned_df.distinct().count() == 3


def test_map_pairs_supports_equi_joins_and_cross_joins(spark):
    numbers_df = spark.range(1, 3)
    names_df = spark.sql("VALUES (1L, 'a'), (2L, 'b') AS t(n, name)")
    joined_df = map_pairs(
        join_pairs(numbers_df, names_df, 0, 0),
        lambda n, record: record.name * n,
        "s string",
    )
    cross_joined_df = map_pairs(
        cross_join(numbers_df, measure_size(names_df)),
        lambda n, record: record.name * n,
        "s string",
    )
    assert rows(joined_df) == [("a",), ("bb",)] and rows(cross_joined_df) == [
        ("a",),
        ("aa",),
        ("b",),
        ("bb",),
    ]


def test_setup_runs_once_per_task_with_side_data(spark):
    def setup(context):
        call_counter = itertools.count()
        offset = sum(context.side_data["offsets"])
        return lambda n: (n + offset, context.task_no, next(call_counter))

    side_data = {"offsets": spark.range(4)}
    result_df = map_with_context(
        spark.range(0, 10, 1, 2), setup, "n bigint, task int, call int", side_data
    )
    assert_rows_equal(result_df, [(n + 6, n // 5, n % 5) for n in range(10)])


def test_single_node_operations_reject_oversized_input(spark, cluster_scale):
    with pytest.raises(ValueError, match="too large"):
        map_with_context(
            spark.range(1), lambda _: abs, "n bigint", {"big": spark.range(100)}
        )
    with pytest.raises(ValueError, match="combinable"):
        reduce_as_one_group(spark.range(100), list)


def test_reduce_all_and_reduce_by_key(spark):
    df = spark.range(100).selectExpr("nullif(id % 3, 0) AS k", "id AS n")
    assert rows(reduce_all(df.select("n"), lambda a, b: a + b)) == [(4950,)]
    assert rows(reduce_all(df.where("n < 0"), max)) == []
    assert rows(reduce_by_key(df, "k", lambda a, b: (a.k, a.n + b.n))) == rows(
        df.groupBy("k").sum("n")
    )
    assert_rows_equal(
        reduce_by_key(df.select("n"), F.col("n") % 2, max), [(98,), (99,)]
    )


def test_nan_signed_zero_and_array_keys_follow_sql_grouping_semantics(spark):
    df = spark.range(40).selectExpr(
        "array(double('NaN'), 0D, -0D, NULL)[id % 4] AS x", "array(id % 1) AS ys"
    )
    group_sizes_df = reduce_groups(
        df, ["x", "ys"], lambda records: [sum(1 for _ in records)], "n int"
    )
    assert rows(group_sizes_df) == [(10,), (10,), (20,)]


def test_reduce_groups_sorts_records_and_allows_early_exit(spark):
    result_df = reduce_groups(
        spark.range(50),
        F.col("id") % 2,
        lambda values: itertools.islice(values, 2),
        "n bigint",
        order=F.desc("id"),
    )
    assert rows(result_df) == [(46,), (47,), (48,), (49,)]


@pytest.mark.parametrize("combinable", [False, True])
def test_reduce_as_one_group_reduces_across_partitions(spark, combinable):
    def get_top_two(df):
        return reduce_as_one_group(
            df,
            lambda values: [next(values), next(values)],
            order=F.desc("id"),
            combinable=combinable,
        )

    assert rows(get_top_two(spark.range(0, 100, 1, 4))) == [(98,), (99,)]
    assert rows(get_top_two(spark.range(100).where("id < 0"))) == []


def test_aggregate_field_passes_sorted_value_counts_and_total(spark):
    df = spark.sql(
        "VALUES (1, 5), (1, NULL), (1, -2), (1, 5), (NULL, 3), (2, NULL) AS t(k, v)"
    )
    result_df = aggregate_field(
        df,
        "k",
        "v",
        lambda value_counts, n: f"{n}: {list(value_counts)}",
        "seen string",
    )
    assert rows(result_df) == [(1, 3, "3: [(-2, 1), (5, 2)]"), (None, 1, "1: [(3, 1)]")]


@pytest.mark.parametrize("second_is_read_first", [False, True])
def test_co_group_iterators_can_be_consumed_in_either_order(
    spark, second_is_read_first
):
    def summarize_groups(key, numbers, names):
        if second_is_read_first:
            names = list(names)
        yield key, sum(number.n for number in numbers), len(list(names))

    numbers_df = spark.range(20).selectExpr("nullif(id % 2, 0) AS k", "id AS n")
    names_df = spark.sql("VALUES (1), (1), (7) AS t(k)")
    result_df = co_group(
        numbers_df,
        names_df,
        "k",
        0,
        summarize_groups,
        "k bigint, total bigint, n_names int",
    )
    assert rows(result_df) == [(1, 100, 2), (7, 0, 1), (None, 90, 0)]


def test_divisible_co_group_splits_hot_keys(spark, cluster_scale):
    def count_records(key, names, numbers):
        yield key, len(list(names)), len(list(numbers))

    names_df = spark.sql("VALUES (1L), (1L), (7L) AS t(k)")
    numbers_df = spark.range(0, 400, 1, 16).selectExpr("if(id < 399, 1, id) AS k")
    actual = rows(
        co_group(
            names_df,
            numbers_df,
            0,
            0,
            count_records,
            "k bigint, n_names int, n_numbers int",
            divisible=True,
        )
    )
    hot_key_counts = [row[1:] for row in actual if row[0] == 1]
    assert [row for row in actual if row[0] != 1] == [(399, 0, 1), (7, 1, 0)]
    assert (
        all(n_names == 2 and n <= 50 for n_names, n in hot_key_counts)
        and sum(n for _, n in hot_key_counts) == 399
    )


def test_custom_aggregates_merge_alongside_builtin_aggregates(spark):
    df = spark.range(0, 30_000, 1, 3).selectExpr(
        "nullif(id % 3, 0) AS k", "if(id % 3 = 2, NULL, id % 7) AS v"
    )
    distinct_count = Aggregate(
        "v", "int", lambda values: set(values.to_pylist()), set.union, len
    )
    was_split = Aggregate(F.lit(0), "boolean", len, max, lambda n: n <= 10_000)
    aggregates = {
        "n": row_count(),
        "low": min_of(1, "bigint"),
        "different": distinct_count,
        "was_split": was_split,
    }
    expected_groups = [
        (None, False, 10_000, 0, 7, True),
        (1, False, 10_000, 0, 7, True),
        (2, False, 10_000, None, None, True),
    ]
    assert_rows_equal(
        aggregate_with(df, "k", with_total=True, **aggregates),
        [*expected_groups, (None, True, 30_000, 0, 7, True)],
    )
    assert_rows_equal(aggregate_with(df, **aggregates), [(30_000, 0, 7, True)])
    assert_rows_equal(aggregate_with(df.limit(0), **aggregates), [])


def test_combinable_reduce_pre_aggregates_hot_keys(spark):
    def sum_values(records):
        keys, values = zip(*records)
        assert len(values) <= 1000
        yield keys[0], sum(values)

    df = spark.range(0, 4000, 1, 4).selectExpr(
        "if(id < 3900, NULL, 'rare') AS k", "1L AS n"
    )
    assert_rows_equal(
        reduce_groups(df, "k", sum_values, df.schema, combinable=True),
        [(None, 3900), ("rare", 100)],
    )


def test_reduce_as_one_group_tree_reduces_or_raises_if_data_does_not_shrink(
    spark, written
):
    def take_smallest(numbers):
        return itertools.islice(numbers, 10)

    df = spark.range(0, 4000, 1, 40)
    with settings(spark, {limits.SINGLE_TASK_BYTES: "800"}):
        assert_rows_equal(
            reduce_as_one_group(df, take_smallest, order="id", combinable=True),
            [(n,) for n in range(10)],
        )
        assert [table.n_rows for table in written] == [400, 80, 20]
        with pytest.raises(ValueError, match="too much"):
            reduce_as_one_group(df, lambda numbers: numbers, combinable=True)


def test_side_data_is_computed_once(spark):
    n_calls = spark.sparkContext.accumulator(0)
    side_df = map_records(spark.range(3), lambda n: n_calls.add(1) or n, "n bigint")
    totals_df = map_with_context(
        spark.range(1),
        lambda context: lambda _: sum(context.side_data["s"]),
        "n bigint",
        {"s": side_df},
    )
    assert rows(totals_df) == [(3,)] and n_calls.value == 3
