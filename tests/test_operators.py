import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.operators import partitioning
from tallymill.operators.aggregates import (
    aggregate,
    deduplicate_by_key,
    top_n_per_group,
)
from tallymill.operators.co_occurrence import count_co_occurrences, meetings
from tallymill.operators.joins import (
    anti_join,
    join_pairs,
    lookup_join,
    project_pairs,
    semi_join,
)
from tallymill.operators.ordering import first, sort_partitions, top_n, zip_with_index
from tallymill.operators.partitioning import (
    count_per_partition,
    partition_by_hash,
    profile_key_distribution,
    rebalance,
)
from tallymill.operators.products import cross_join
from tallymill.operators.relational import (
    count_duplicates,
    expand_duplicates,
    project,
    union_all,
)
from tallymill.operators.sorted_groups import with_running_sums, with_previous_row
from tallymill.plans.sizing import measure_size
from tests.support import assert_rows_equal, get_executed_plan, rows, settings, make_df


def generate_skewed_records(seed, count):
    """Generate records with two hot keys (0 and null) and many duplicate rows."""
    choice = random.Random(seed).choice
    return [
        (
            choice([0, 0, None, choice(range(40))]),
            choice([None, 1, 1, choice(range(50))]),
        )
        for _ in range(count)
    ]


LEFT = generate_skewed_records(1, 300)
RIGHT = generate_skewed_records(2, 90)


@pytest.fixture
def left(spark):
    return make_df(spark, LEFT, "k int, a int")


@pytest.fixture
def right(spark):
    return make_df(spark, RIGHT, "k bigint, b int")


@pytest.fixture(params=["neither", "first", "second"])
def sides(request, any_scale, left, right):
    """Return the left and right join inputs, with size statistics on at most one of them."""
    return measure_size(left) if request.param == "first" else left, (
        measure_size(right) if request.param == "second" else right
    )


def test_join_with_hot_keys_on_both_sides(sides):
    expected = [(a, b) for a in LEFT for b in RIGHT if a[0] == b[0] is not None]
    assert_rows_equal(join_pairs(*sides, "k", 0), expected)


def test_join_on_composite_and_computed_keys(left, right):
    pairs_df = join_pairs(left, right, [0, F.col("a") + 1], ["k", 1])
    expected = [
        (b, k, a, k)
        for k, a in LEFT
        for j, b in RIGHT
        if None not in (k, a) and (k, a + 1) == (j, b)
    ]
    assert_rows_equal(
        project_pairs(pairs_df, ("second", 1), "first", ("second", "k")), expected
    )
    with pytest.raises(ValueError):
        join_pairs(left, right, [0, 1], 0)


def test_measured_side_is_broadcast_only_below_threshold(spark, left, right):
    assert "BuildRight" in get_executed_plan(
        join_pairs(left, measure_size(right), 0, 0)
    )
    assert "BuildLeft" in get_executed_plan(join_pairs(measure_size(left), right, 0, 0))
    with settings(spark, {"spark.tallymill.broadcastBytes": "100"}):
        assert "SortMergeJoin" in get_executed_plan(
            join_pairs(left, measure_size(right), 0, 0)
        )


@pytest.mark.parametrize("hot_key_rows", ["10", "1000"], ids=["salted", "plain"])
def test_uses_shuffled_hash_join_when_one_side_is_small_per_task(
    spark, left, hot_key_rows
):
    records = [(k, k % 3 or None) for k in range(30)] + [(0, None), (None, 1)]
    small_side = measure_size(make_df(spark, records, "k int, b int"))
    expected = [(a, b) for a in LEFT for b in records if a[0] == b[0] is not None]
    conf = {
        "spark.tallymill.broadcastBytes": str(small_side.n_bytes // 2),
        "spark.tallymill.hotKeyRows": hot_key_rows,
    }
    with settings(spark, conf):
        joins_by_build_side = {
            "Right": join_pairs(left, small_side, 0, 0),
            "Left": join_pairs(small_side, left, 0, 0)["second", "first"],
        }
    for build_side, pairs_df in joins_by_build_side.items():
        assert re.search(
            f"ShuffledHashJoin .* Build{build_side}", get_executed_plan(pairs_df)
        ) and "Sort" not in get_executed_plan(pairs_df)
        assert_rows_equal(pairs_df, expected)


def test_avoids_shuffled_hash_join_when_measured_side_has_hot_key(spark, left, right):
    skewed_side = measure_size(right)
    conf = {
        "spark.tallymill.broadcastBytes": str(skewed_side.n_bytes // 2),
        "spark.tallymill.hotKeyRows": "10",
    }
    with settings(spark, conf):
        for pairs_df in join_pairs(left, skewed_side, 0, 0), join_pairs(
            skewed_side, left, 0, 0
        ):
            assert "ShuffledHashJoin" not in get_executed_plan(pairs_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(any_scale, left, right, how):
    lookup_df = right.groupBy("k").count()
    assert rows(lookup_join(left, lookup_df, "k", how)) == rows(
        left.join(lookup_df, "k", how)
    )


def test_salted_lookup_join_distributes_hot_key_across_partitions(spark, cluster_scale):
    fact_df = spark.range(0, 60_000, 1, 32).selectExpr("if(id % 2 = 0, 0, id) AS id")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = count_per_partition(
            lookup_join(fact_df, spark.range(60_000), "id")
        ).collect()
    assert (
        max(row.n_rows for row in partition_sizes) < 20_000
        and partition_sizes[0].total_rows == 60_000
    )


def test_semi_and_anti_joins_are_complementary(left, right):
    right_keys = {k for k, _ in RIGHT} - {None}
    assert_rows_equal(
        semi_join(left, right, "k"), [row for row in LEFT if row[0] in right_keys]
    )
    assert_rows_equal(
        anti_join(left, right, "k"), [row for row in LEFT if row[0] not in right_keys]
    )


def test_cross_join_returns_all_pairs_without_nested_loop_join(sides, right):
    pairs_df = cross_join(*sides, allow_large=True)
    assert_rows_equal(pairs_df, itertools.product(LEFT, RIGHT))
    assert "Cartesian" not in get_executed_plan(
        pairs_df
    ) and "NestedLoop" not in get_executed_plan(pairs_df)
    for empty_side in right.limit(0), measure_size(right.limit(0)):
        assert cross_join(sides[0], empty_side, allow_large=True).isEmpty()


def test_cross_join_of_large_tables_requires_allow_large(spark, cluster_scale):
    with pytest.raises(ValueError, match="allow_large"):
        cross_join(spark.range(3), measure_size(spark.range(3)))


def test_semi_and_anti_joins_accept_different_join_keys_per_side(spark, any_scale):
    pages_df = make_df(
        spark, [(1, "/A"), (1, "/A"), (2, "/b"), (3, None)], "rank int, url string"
    )
    visits_df = make_df(
        spark, [("/a", 1), ("/a", 1), ("/b", 9), (None, 3)], "target string, n int"
    )
    assert_rows_equal(
        anti_join(pages_df, visits_df, 1, 0), [(1, "/A"), (1, "/A"), (3, None)]
    )
    assert_rows_equal(
        semi_join(pages_df, visits_df, [F.lower("url"), "rank"], ["target", 1]),
        [(1, "/A"), (1, "/A")],
    )
    with pytest.raises(ValueError):
        semi_join(pages_df, visits_df, [0, 1], 0)


def test_rebalance_preserves_rows(right):
    assert_rows_equal(rebalance(right, 5), RIGHT)


def test_aggregate_carries_columns_from_one_row_and_returns_no_rows_for_empty_input(
    spark,
):
    df = spark.sql("VALUES (1, NULL, 'x', 5), (1, 'y', NULL, 7) AS t(k, p, q, n)")
    assert rows(aggregate(df, 0, n=F.sum("n"), carry=["p", "q"]))[0] in [
        (1, 12, None, "x"),
        (1, 12, "y", None),
    ]
    assert rows(aggregate(df, low=F.min("n"), high=F.max("n"))) == [(5, 7)]
    assert rows(aggregate(df.limit(0), low=F.min("n"))) == []


@pytest.mark.parametrize("count", [2, 1500])
def test_top_n_per_group(spark, count):
    top_df = top_n_per_group(spark.range(6000), F.col("id") % 2, count, F.desc("id"))
    assert_rows_equal(top_df, [(5999 - i, i // 2 + 1) for i in range(2 * count)])
    assert count > 1000 or "Partial" in get_executed_plan(top_df)


def test_deduplicate_by_key_keeps_one_row_per_key(left):
    assert Counter(row.k for row in deduplicate_by_key(left, "k").collect()) == Counter(
        {k for k, _ in LEFT}
    )
    assert rows(deduplicate_by_key(left, "k", F.desc_nulls_last("a"))) == rows(
        left.groupBy("k").max("a")
    )


def test_first_and_top_n(spark):
    assert (
        first(spark.range(10), 3).count() == 3 and first(spark.range(2), 3).count() == 2
    )
    assert rows(top_n(spark.range(10), 2, F.desc("id"))) == [(8, 2), (9, 1)]


def test_zip_with_index_follows_sort_order_or_partition_order(spark, left):
    shuffled_df = spark.range(5000).repartition(7)
    assert_rows_equal(
        zip_with_index(shuffled_df, F.desc("id")), [(i, 4999 - i) for i in range(5000)]
    )
    assert_rows_equal(zip_with_index(left), [(*row, i) for i, row in enumerate(LEFT)])
    assert zip_with_index(spark.range(0), "id").isEmpty()


def test_sorts_within_partitions_without_shuffle(spark):
    sorted_df = sort_partitions(spark.range(0, 6, 1, 2), F.desc("id"))
    assert rows(sorted_df) == [
        (0, 1, 2),
        (0, 2, 1),
        (0, 3, 0),
        (1, 1, 5),
        (1, 2, 4),
        (1, 3, 3),
    ]
    assert "Exchange" not in get_executed_plan(sorted_df)


def test_sorted_group_operators_match_native_window_functions(any_scale, left):
    order = F.desc_nulls_last("a")
    window = Window.partitionBy("k").orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    expected_sums_df = left.select(
        "*",
        F.count("*").over(running_window),
        F.sum(F.coalesce("a", F.lit(0))).over(running_window),
    )
    assert rows(
        with_running_sums(left, "k", order, n=F.lit(1), total=F.col("a"))
    ) == rows(expected_sums_df)
    assert rows(with_previous_row(left, "k", order, ["a"])) == rows(
        left.select("*", F.lag(F.struct("a")).over(window))
    )


def test_key_distribution_profile_matches_actual_partition_sizes(left):
    profile_df = profile_key_distribution(left, "k", 64)
    partition_sizes_df = count_per_partition(partition_by_hash(left, "k", 64))
    assert rows(profile_df.select(partition_sizes_df.columns)) == rows(
        partition_sizes_df
    )
    assert profile_df.count() == 64 and profile_df.first().total_keys == len(
        {k for k, _ in LEFT}
    )
    with pytest.raises(ValueError):
        partition_by_hash(left, [])


def test_packed_shuffle_preserves_rows_and_partition_assignment(
    spark, left, monkeypatch
):
    monkeypatch.setattr(partitioning, "_PACK_BYTES", 1000)
    df = left.selectExpr(
        "*",
        "array(0D, double('-0.0'), double('NaN'), 1.5D)[a % 4] AS x",
        "array('', 'é', NULL)[a % 3] AS `odd.name`",
        "array(k, a) AS both",
        "timestamp_micros(a) AS time",
    )

    def collect_partitioned_rows(input_df, key, packed):
        partitioned_df = partition_by_hash(input_df, key, 7, packed=packed).select(
            "*", F.spark_partition_id()
        )
        return Counter(map(repr, rows(partitioned_df)))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        for key in ("k", ["odd.name", 1], F.col("a") % 3):
            assert collect_partitioned_rows(
                df, key, packed=True
            ) == collect_partitioned_rows(df, key, packed=False)
        assert not collect_partitioned_rows(df.where("a < 0"), "k", packed=True)


def test_rebalance_equalizes_partition_sizes(spark):
    partition_sizes_df = count_per_partition(
        rebalance(spark.range(0, 4000, 1, 4).where("id < 1000"), 5)
    )
    assert rows(partition_sizes_df) == [
        (partition_id, 200, 1000) for partition_id in range(5)
    ]


def test_co_occurring_pairs_are_generated_once_per_group(spark, any_scale):
    groups = {
        "long": range(20),
        "short": [3, 5, 5, 30],
        "single": [1],
        None: range(15, 25),
    }
    df = make_df(
        spark,
        [(g, m) for g, members in groups.items() for m in members],
        "g string, m int",
    )
    non_null_groups = {g: sorted(set(members)) for g, members in groups.items() if g}
    pair_counts = Counter(
        pair
        for members in non_null_groups.values()
        for pair in itertools.combinations(members, 2)
    )
    assert_rows_equal(
        count_co_occurrences(df, "g", "m"),
        [(*pair, n) for pair, n in pair_counts.items()],
    )
    expected = [
        (g, a, b)
        for g in non_null_groups
        for a, b in itertools.permutations(non_null_groups[g], 2)
        if b % 5 == 0
    ]
    assert_rows_equal(meetings(df, "g", "m", second_if="m % 5 = 0"), expected)


def test_project_and_union(spark, left, right):
    assert_rows_equal(project(left, 1, 0, 1), [(a, k, a) for k, a in LEFT])
    assert_rows_equal(union_all(left, left.toDF("x", "y")), LEFT + LEFT)
    with pytest.raises(TypeError):
        union_all(left, right)


def test_count_and_expand_duplicates(spark, left):
    assert_rows_equal(expand_duplicates(count_duplicates(left)), LEFT)
    assert (
        expand_duplicates(
            spark.sql("VALUES ('a', 140000L), ('b', 0L) AS t(x, repeats)")
        ).count()
        == 140_000
    )
