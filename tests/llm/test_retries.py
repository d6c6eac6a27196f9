"""Verify that operators that shuffle return the same results when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from tallymill.llm.embeddings import group_similar_vectors
from tallymill.llm.near_duplicates import group_near_duplicates
from tallymill.llm.repeats import remove_repeats
from tests.support import assert_rows_equal


@pytest.fixture
def flaky(spark):
    """Return 40 rows (the last 10 duplicate the first 10) from tasks whose first attempt fails after emitting its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    return (
        spark.range(0, 40, 1, 2)
        .mapInArrow(fail_first_attempt, "id bigint")
        .selectExpr(
            "id AS doc_id",
            "sha2(string(id % 30), 512) || sha2(string(30 + id % 30), 512) AS text",
            "transform(sequence(0, 29), axis -> double(axis = id % 30)) AS embedding",
        )
    )


def test_detects_duplicates_without_false_positives_from_task_retries(flaky):
    expected_kept = [(n, n < 30) for n in range(40)]
    assert_rows_equal(
        group_near_duplicates(flaky).select("doc_id", "kept"), expected_kept
    )
    assert_rows_equal(
        group_similar_vectors(flaky, vec_id="doc_id").select("vec_id", "kept"),
        expected_kept,
    )
    assert_rows_equal(
        remove_repeats(flaky).select("doc_id", "n_removed"),
        [(n, 256 * (n % 30 < 10)) for n in range(40)],
    )
