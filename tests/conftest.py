import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from freshet.operators.skew import SMALL_INPUT_SETTING
from freshet.paths import HadoopPath
from freshet.runtime import build_session, scoped_settings
from freshet.sinks.table import BUCKETS_CONF_KEY
from tests import feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, to catch time-zone-dependent results.

    Tables use multiple key buckets regardless of their size.
    """
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            BUCKETS_CONF_KEY: "2",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shop_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop_dir():
    """Return the path to a dataset with enough orders to measure model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return feeds.write_tables(
        tmp_path_factory.mktemp("odd"), **feeds.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return feeds.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def split_hot_keys(spark):
    """Force skew handling even for tiny inputs, so that hot keys are salted and split."""
    with scoped_settings(spark, {SMALL_INPUT_SETTING: "0"}):
        yield


@pytest.fixture(params=["shop", "odd"])
def data_dir(request):
    """Provide the shop data with small-input plans, then edge-case data with large-input plans."""
    if request.param == "odd":
        request.getfixturevalue("split_hot_keys")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def started_cases():
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_cases):
    """Run `check(name)` concurrently for all selected cases of a test and await this case's result.

    Jobs on tiny datasets spend most of their time in query planning, so they parallelize well.
    """
    pool, futures = started_cases

    def run(check):
        if request.node not in futures:
            for case in request.session.items:
                if case.function is request.function:
                    futures[case] = pool.submit(check, case.callspec.params["name"])
        futures[request.node].result()

    return run


@pytest.fixture
def folder(spark, tmp_path):
    return HadoopPath(spark, str(tmp_path))
