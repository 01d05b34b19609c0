import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from nutriweave import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.sessions import plan_of
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(samples, tmp_path_factory) -> dict[str, str]:
    """Return the paths of the sample, edge-case and empty datasets, each containing all tables."""
    return {
        "sample": str(samples / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def job_results(request, spark, data_dirs):
    """Map each selected `(job, data)` test case in the module to a future of its result.

    Query planning dominates on such small inputs, so jobs run concurrently. Plans must not contain
    Cartesian products, nested loop joins or row-at-a-time Python UDFs.
    """

    def run_job(job, data):
        df = job(spark, data_dirs[data])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(df)
        )
        return df.toArrow()

    cases = [
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_results, job, data):
    """Return the output of `job` on the dataset named by `data`, as an Arrow table."""
    return job_results[job, data].result()


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
