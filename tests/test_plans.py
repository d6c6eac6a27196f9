from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallymill.operators.iteration import iterate_delta
from tallymill.plans import limits
from tallymill.plans.concurrency import run_together
from tallymill.plans.scratch import get_checkpoint_dir
from tallymill.plans.sizing import collect_if_small, measure_size
from tallymill.plans.skew import find_hot_keys, salt_hot_rows
from tallymill.plans.snapshot import Snapshot, create_snapshots, temporary_snapshots
from tests.support import assert_rows_equal, rows, settings


def test_snapshots_use_checkpoint_dir_and_discard_only_their_own_files(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            retained = Snapshot(spark.range(5), total="sum(id)")
            discarded = Snapshot(spark.range(0))
    assert (retained.n_rows, retained.metrics, discarded.n_rows, discarded.n_bytes) == (
        5,
        {"total": 10},
        0,
        0,
    )
    assert len(list(tmp_path.glob("*/*"))) == 2
    discarded.discard()
    assert len(list(tmp_path.glob("*/*"))) == 1 and retained.df.count() == 5


def test_temporary_snapshots_are_deleted_on_context_exit(spark):
    def is_on_disk(files):
        return Path(urlparse(files[0]).path).exists()

    persistent_files = Snapshot(spark.range(1)).df.inputFiles()
    with temporary_snapshots():
        temporary_files = create_snapshots(spark.range(1), spark.range(2))[
            1
        ].df.inputFiles()
        assert is_on_disk(temporary_files)
    assert is_on_disk(persistent_files) and not is_on_disk(temporary_files)


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "value", ["text", "array(text)", "struct(array(struct(text)))", "map(1, text)"]
)
def test_size_includes_string_and_nested_column_contents(spark, value):
    df = spark.range(10).selectExpr("repeat('é', 500) AS text").selectExpr(value)
    assert 10_000 < measure_size(df).n_bytes == Snapshot(df).n_bytes < 11_000
    with settings(spark, {limits.BROADCAST_BYTES: "10000"}):
        assert collect_if_small(df) is None and len(collect_if_small(df.limit(2))) == 2


def test_hot_keys_are_detected_and_salted_even_with_identical_rows(spark):
    df = spark.range(0, 300_000, 1, 24).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS k"
    )
    hot_keys = find_hot_keys(df, ["k"])
    assert {row.k for row in hot_keys.collect()} == {-1, None}
    max_group_size = (
        salt_hot_rows(df, hot_keys, ["k"], "part")
        .groupBy("k", "part")
        .count()
        .agg(F.max("count"))
    )
    assert max_group_size.first()[0] <= 51_000
    assert (
        find_hot_keys(spark.range(300_000), ["id"]) is None
        and find_hot_keys(spark.range(0), ["id"]) is None
    )


def test_hot_key_in_single_partition_is_salted(spark):
    df = spark.range(0, 400_000, 1, 1).selectExpr(
        "0 AS k", "id", "map(1, 2) AS unhashable"
    )
    salt_counts = (
        salt_hot_rows(df, find_hot_keys(df, ["k"]), ["k"], "part")
        .groupBy("part")
        .count()
    )
    assert salt_counts.agg(F.max("count")).first()[0] <= 60_000


def count_down(solution, workset):
    changes = workset.df.selectExpr("n % 3 AS k", "n AS v")
    return changes, workset.df.selectExpr("n - 1 AS n").where("n > 0")


@pytest.mark.parametrize(
    ("limit", "expected"),
    [
        (None, [(0, 3), (1, 1), (2, 2), (None, None)]),
        (2, [(0, 99), (1, 10), (2, 11), (None, None)]),
        (0, [(0, 99), (None, None)]),
    ],
)
def test_iterate_delta_upserts_until_empty_workset_or_iteration_limit(
    spark, limit, expected
):
    solution = spark.sql("VALUES (0, 99), (NULL, NULL) AS t(k, v)")
    assert_rows_equal(
        iterate_delta(solution, spark.sql("SELECT 11 AS n"), count_down, "k", limit),
        expected,
    )


def test_iteration_step_sees_previous_updates_and_can_upsert_null(spark):
    def double_or_nullify(solution, workset):
        changes = solution.where("v IS NOT NULL").selectExpr(
            "k", "if(v < 4, v * 2, NULL) AS v"
        )
        return changes, changes

    initial_df = spark.sql("SELECT 'a' AS k, 1 AS v")
    assert rows(iterate_delta(initial_df, initial_df, double_or_nullify, "k", 2)) == [
        ("a", 4)
    ]
    assert rows(iterate_delta(initial_df, initial_df, double_or_nullify, "k")) == [
        ("a", None)
    ]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_together(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, spark.range(3).count, lambda: 1 / 0)
