import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from offerbook.session import build_session, configured
from tests.awkward import generate_edge_case_tables
from tests.events import SparkEventLog, build_event_log_config
from tests.support import write_tables

# Each example runs a Spark job, so keep the example count low and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        action="append",
        default=[],
        help="also compare every query with its SQL on this folder of TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            # A large UTC offset with DST, because results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            **build_event_log_config(tmp_path_factory.mktemp("events")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-data plans."""
    large_data_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, large_data_config):
        yield


@pytest.fixture
def events(spark) -> SparkEventLog:
    """Capture the plans, jobs and tasks that run during a test."""
    return SparkEventLog(spark)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)
