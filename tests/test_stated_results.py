"""Test that every query with reference SQL returns exactly the same rows as that SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import plans
from tests.support.compare import STATEMENTS, assert_matches_sql

QUERIES = {
    name: query
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    for name, query in vars(importlib.import_module(module.name)).items()
    if name in STATEMENTS and "data_dir" in getattr(query, "__annotations__", ())
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir):
    """Run the selected queries in a thread pool, since each mostly waits on small Spark jobs."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): (
            data_dirs[case["data"]],
            pool.submit(QUERIES[case["name"]], spark, data_dirs[case["data"]]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, data, name):
    data_dir, future = results[data, name]
    assert assert_matches_sql(future.result(), data_dir, STATEMENTS[name]) > 0
