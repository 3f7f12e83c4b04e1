"""Shared test fixtures. ``TEST_DATA_DIR`` points to the directory containing sf0.001 and sf0.01."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from meshwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Results must be in UTC regardless of session time zone. The data spans a DST change in this zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # maxFailures=2 allows a failed task to be retried, as on a cluster.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def setting(spark):
    """Set Spark config options for the duration of one test."""
    keys = []

    def set_conf(key, value):
        keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in keys:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def concurrently(request):
    """``concurrently(func)`` submits ``func(case)`` to a thread pool for each selected ``case`` in the module."""
    items = [item for item in request.session.items if item.module is request.module]
    param_sets = [item.callspec.params for item in items if hasattr(item, "callspec")]
    cases = dict.fromkeys(params["case"] for params in param_sets if "case" in params)
    with ThreadPoolExecutor(4) as pool:
        yield lambda func: {case: pool.submit(func, case) for case in cases}
        pool.shutdown(cancel_futures=True)
