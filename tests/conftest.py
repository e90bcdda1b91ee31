"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from fleetloom.jobs import JOBS
from fleetloom.session import get_session
from tests.messy_data import write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing a realistic sample of all source tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Write small synthetic tables with many nulls, ties, duplicates and malformed values."""
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="module")
def start_jobs(request, spark):
    """Yield a function that submits jobs to run against a data directory.

    Jobs are taken from the ``name`` parameter of the module's selected tests. The function returns
    a future of each job's schema and rows. Query planning dominates the runtime of small jobs, so
    running them concurrently is much faster.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def run_job(name, data_dir):
        result = JOBS[name](spark, data_dir)
        return dict(result.dtypes), result.collect()

    pool = ThreadPoolExecutor(4)
    yield lambda data_dir: {
        name: pool.submit(run_job, name, data_dir) for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf
