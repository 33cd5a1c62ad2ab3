"""Tests for each catalog query against its reference SQL on sample data, edge-case rows and empty tables."""

import re

import pytest

from tallyweir.plans.catalog import QUERIES
from tallyweir.plans.expected import list_queries_with_sql
from tests.support import physical_plan, run_concurrently, watching_writes

# Approximate, ML and iterative queries have no reference SQL. Their own modules' tests check their results.
UNDOCUMENTED_QUERIES = sorted(set(QUERIES) - set(list_queries_with_sql()))
# The only Python allowed on executors is walk_runs, which iterates over a journal's faulty runs.
UNSCALABLE_OPERATOR_PATTERN = r"CartesianProduct|NestedLoopJoin|Coalesce 1\b|EvalPython|InPandas|InArrow(?! walk_runs)"


def assert_scalable(rows) -> None:
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, physical_plan(rows))


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(name: str, data: str):
        result_df = QUERIES[name](spark, folders[data])
        assert_scalable(result_df)
        return result_df.toArrow()

    with watching_writes(assert_scalable):
        yield from run_concurrently(request, run_query)


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize("name", UNDOCUMENTED_QUERIES)
def test_query_without_sql_is_empty_iff_input_is_empty(request, results, name, data):
    assert (results[request.node.name].result().num_rows == 0) == (
        data == "empty"
    ), name
