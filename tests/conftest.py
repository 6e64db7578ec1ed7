import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from ratewake.session import build_session, checkpoint
from ratewake.sources.lake import Lake
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return tables.write(
        tmp_path_factory.mktemp("awkward"), **tables.generate_edge_case_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize tests over realistic, edge-case and empty input tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def result_of(spark):
    """``result_of(query, data_dir)`` runs a named query once and caches its result."""
    return cache(lambda query, data_dir: checkpoint(query(spark, data_dir)))


@pytest.fixture(scope="session")
def run_ahead(result_of):
    """Warm the result cache concurrently, since one query leaves most cores idle on small tables.

    Exceptions are not cached, so a failing query raises again in the test that requests its result.
    """

    def warm_cache(queries, data_dir):
        with ThreadPoolExecutor(6) as pool:
            for query in queries:
                pool.submit(result_of, query, data_dir)

    return warm_cache


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(
        spark, str(tmp_path / "a lake"), namespace=f"lake_{abs(hash(tmp_path))}"
    )
