"""Tests that each query with reference SQL in a `*_sql` module matches DuckDB's result for that SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from speechprep import queries
from speechprep.errors import InputError
from tests.helpers import assert_same_rows, run_sql

QUERIES_REQUIRING_SAMPLES = ("training_manifest", "download_and_assemble")


def discover_sql_queries():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            statements = vars(importlib.import_module(module.name))
            for name, query in vars(
                importlib.import_module(module.name.removesuffix("_sql"))
            ).items():
                if callable(query) and name.upper() in statements:
                    yield pytest.param(query, statements[name.upper()], id=name)


def compare(spark, query, sql, folder):
    assert_same_rows(query(spark, folder), run_sql(sql, folder))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since planning dominates the runtime of small queries."""
    cases = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in cases:
        folder = request.getfixturevalue(case.params["corpus_dir"])
        futures[case.id] = pool.submit(
            compare, spark, case.params["query"], case.params["sql"], folder
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("corpus_dir", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_reference_sql(comparisons, request, query, sql, corpus_dir):
    comparison = comparisons[request.node.callspec.id]
    if corpus_dir == "empty_dir" and query.__name__ in QUERIES_REQUIRING_SAMPLES:
        with pytest.raises(InputError, match="no valid pair"):
            comparison.result()
    else:
        comparison.result()
