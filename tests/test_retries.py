"""Test that results stay correct when tasks fail mid-execution and are retried."""

import pytest
from pyspark import TaskContext

from tallymill.operators.joins import lookup_join
from tallymill.operators.ordering import zip_with_index
from tallymill.plans.snapshot import Snapshot
from tallymill.sources.quarantine import write_quarantine
from tests.support import assert_rows_equal, settings


@pytest.fixture
def flaky(spark):
    """Yield a DataFrame of IDs 0-599 whose tasks fail on their first attempt, after emitting their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        yield spark.range(0, 600, 1, 6).mapInArrow(fail_first_attempt, "id bigint")


def test_row_count_metrics_do_not_double_count(flaky, tmp_path):
    snapshot = Snapshot(flaky)
    assert (
        snapshot.n_rows
        == snapshot.df.count()
        == write_quarantine(flaky, f"{tmp_path}/rejected")
        == 600
    )


def test_zip_with_index_has_no_gaps_or_duplicates(flaky):
    assert_rows_equal(zip_with_index(flaky), [(n, n) for n in range(600)])


def test_salted_join_preserves_all_rows(spark, cluster_scale, flaky):
    facts = flaky.selectExpr("if(id % 2 = 0, 0, id) AS id", "id AS n")
    assert_rows_equal(
        lookup_join(facts, spark.range(600), "id"),
        [(n * (n % 2), n) for n in range(600)],
    )
