import os
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest
from pyspark.sql import SparkSession

from stargauge.session import BROADCAST_BYTES, CHECKPOINT_DIR, TASK_ROWS
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        # Disable the optimising JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.conf.set(CHECKPOINT_DIR, str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces large-table code paths on small tables and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "0")
    session.conf.set(TASK_ROWS, "50")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(), files=3
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in make_edge_case_tables()}
    )


SHARED_FIXTURES = {"spark", "strained_spark", "sample_dir", "awkward_dir", "empty_dir"}
OUTCOME_KEY = pytest.StashKey[Future]()


def get_test_params(item):
    return item.callspec.params if hasattr(item, "callspec") else {}


def is_independent(item):
    """Return whether a test depends only on shared fixtures, its own parameters and ``tmp_path``."""
    return set(signature(item.obj).parameters) <= {
        *SHARED_FIXTURES,
        *get_test_params(item),
        "tmp_path",
    }


def pytest_collection_modifyitems(items):
    """Order independent tests first so they finish before any test that patches state or captures output."""
    items.sort(key=lambda item: not is_independent(item))


@pytest.fixture(scope="session", autouse=True)
def head_start(request, tmp_path_factory):
    """Run independent tests concurrently, since single-threaded query planning dominates on tables this small."""

    def resolve_argument(item, name):
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        if name in SHARED_FIXTURES or name in ("any_spark", "any_dir"):
            return request.getfixturevalue(get_test_params(item).get(name, name))
        return get_test_params(item)[name]

    pool = ThreadPoolExecutor(min(8, os.cpu_count()))
    for item in filter(is_independent, request.session.items):
        if OUTCOME_KEY not in item.stash:
            kwargs = {
                name: resolve_argument(item, name)
                for name in signature(item.obj).parameters
            }
            item.stash[OUTCOME_KEY] = pool.submit(item.obj, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    """Report the result of a test already submitted to the thread pool instead of running it again."""
    if OUTCOME_KEY in pyfuncitem.stash:
        pyfuncitem.stash[OUTCOME_KEY].result()
        return True
    return None
