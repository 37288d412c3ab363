"""Shared fixtures for the Spark session and test data directories."""

import os
import threading

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.planted_tables import generate_synthetic_rows

# The tests run thousands of tiny stages, so stage startup time matters more than throughput.
FAST_TEST_CONFIG = {
    "spark.buffer.pageSize": "2m",
    "spark.default.parallelism": "2",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=FAST_TEST_CONFIG)
        .config("spark.stage.maxConsecutiveAttempts", "50")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark SQL settings for the duration of one test."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def losing_shuffles(spark, settings):
    """Simulate repeated loss of all shuffle output, with exponential backoff so jobs can finish."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scheduler = spark._jsc.sc().dagScheduler()
    stop_event = threading.Event()
    host = spark._jsc.sc().env().blockManager().blockManagerId().host()

    def simulate_worker_loss():
        delay_seconds = 0.5
        while not stop_event.wait(delay_seconds):
            scheduler.workerRemoved("worker", host, "lost for the test")
            delay_seconds *= 1.2

    thread = threading.Thread(target=simulate_worker_loss)
    thread.start()
    yield
    stop_event.set()
    thread.join()


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(generate_edge_case_rows(seed=1), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return write_tables(
        generate_synthetic_rows(seed=2), tmp_path_factory.mktemp("planted")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables({}, tmp_path_factory.mktemp("empty"))
