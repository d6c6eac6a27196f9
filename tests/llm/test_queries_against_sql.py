import pytest

from tallymill.llm import queries, sql
from tests.support import assert_matches_sql, data_dir


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "near_duplicate_groups", "vector_groups"]
)
def test_query_matches_reference_sql(spark, name):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        getattr(queries, name)(spark, input_dir), getattr(sql, name.upper()), input_dir
    )
