"""Tests for every built-in query against its reference SQL on typical, edge-case and empty tables."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import freshet.queries
from tests.compare import assert_same_rows, get_data_folder, run_sql


def _discover_queries():
    for module_info in pkgutil.iter_modules(freshet.queries.__path__):
        module = importlib.import_module(f"freshet.queries.{module_info.name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(query).parameters)[:2] == ["spark", "folder"]:
                yield pytest.param(
                    query, getattr(module, f"{name.upper()}_SQL", None), id=name
                )


QUERIES = list(_discover_queries())


@pytest.fixture(scope="module")
def folders(awkward_folder, empty_folder):
    return {
        "ordinary": get_data_folder("sf0.001"),
        "awkward": awkward_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def running(request, spark, folders):
    """Yield a future per selected case, run concurrently because a single case leaves most cores idle."""

    def run_query(query, dataset_name):
        return query(spark, folders[dataset_name]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(params["query"], params["tables"]) for params in selected_params]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_reference_sql(running, folders, query, sql, tables):
    result = running[query, tables].result()
    if tables != "ordinary":
        assert (result.num_rows == 0) == (tables == "empty")
    if sql and tables != "empty":
        assert_same_rows(result, run_sql(folders[tables], sql))
