"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from arcloom import build_session
from tests.support.samples import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.retainedStages": "3000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(sample_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of the smallest sample tables, with edge-case rows added to each."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(sample_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def medium_dir(sample_root: Path) -> str:
    """Directory of sample tables large enough to evaluate search or model quality."""
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="module")
def finished_jobs(
    request: pytest.FixtureRequest, spark: SparkSession
) -> dict[tuple, Future]:
    """Run the jobs for a module's selected tests concurrently.

    On inputs this small, runtime is dominated by single-threaded query planning.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    job_specs = [
        test.callspec.params.get("result")
        for test in tests
        if hasattr(test, "callspec")
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (job, data_fixture): pool.submit(
                _collect, job, spark, request.getfixturevalue(data_fixture)
            )
            for job, data_fixture in dict.fromkeys(filter(None, job_specs))
        }


def _collect(job: Callable, spark: SparkSession, data_dir: str) -> pa.Table:
    return job(spark, data_dir).toArrow()


@pytest.fixture
def result(
    request: pytest.FixtureRequest, finished_jobs: dict[tuple, Future]
) -> pa.Table:
    """Output of the job specified in the test's ``with_job_result`` decorator."""
    return finished_jobs[request.param].result()
