"""Shared fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from adstrata.runtime import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def tiny_patches(monkeypatch):
    """Force even small blocks to split. Tasks see the override because library code is serialised by value."""
    monkeypatch.setattr("adstrata.functions.patches.PATCH_POINTS", 4)
    monkeypatch.setattr("adstrata.functions.patches.PARTNERS_PER_PATCH", 1)


@pytest.fixture(scope="module")
def _running_queries(spark, request):
    """Run a module's selected queries in a thread pool, since a single query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and "query_result" in item.fixturenames
    ]

    def run_query(query, table_dir):
        return query(spark, table_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def query_result(_running_queries, query, tables):
    """Return the result of ``query`` on the directory provided by the fixture named in ``tables``."""
    return _running_queries[query, tables].result()
