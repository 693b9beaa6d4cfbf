"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import QUERIES, get_physical_plan, write_tables
from wattpanel import limits
from wattpanel.session import get_session, session_settings
from wattpanel.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "6g",
    }
    # Allow two attempts per task so that tests can exercise retries.
    return get_session("local[*, 2]", settings)


@pytest.fixture(scope="session")
def samples() -> str:
    """Root directory of the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1",
            2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples: str) -> str:
    """Directory of the sample tables at the smallest scale factor."""
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir(samples: str) -> str:
    """Directory of sample tables with enough bills for statistical checks."""
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small synthetic tables with much dirtier data than the samples."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.make_all_tables())


@pytest.fixture(scope="module")
def outcomes() -> dict[tuple[Callable, str], Future]:
    """Cache of results precomputed by ``run_query``, keyed by test function and query name."""
    return {}


@pytest.fixture
def run_query(
    request: pytest.FixtureRequest, spark: SparkSession, outcomes: dict
) -> Callable[[str, str], pa.Table]:
    """Run a query for a test parametrized by ``name``, asserting that its plan has no Cartesian or nested loop join.

    Small queries leave most cores idle, so the first case runs the queries of all selected cases concurrently.
    """

    def execute_query(name: str, data_dir: str) -> pa.Table:
        result = QUERIES[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin", get_physical_plan(result)
        )
        return result.toArrow()

    def get_result(name: str, data_dir: str) -> pa.Table:
        test_func = request.function
        if (test_func, name) not in outcomes:
            query_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_func
            ]
            with ThreadPoolExecutor(6) as pool:
                outcomes.update(
                    {
                        (test_func, query): pool.submit(execute_query, query, data_dir)
                        for query in query_names
                    }
                )
        return outcomes[test_func, name].result()

    return get_result


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Lower every size threshold so that small inputs exercise the large-input code paths."""
    settings = {
        limits.MAX_BROADCAST_BYTES.key: -1,
        limits.MAX_SORTED_VALUES.key: 5,
        limits.MAX_SOLVER_BYTES.key: -1,
        limits.MAX_WHOLE_FILE_BYTES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        yield
