import os
from pathlib import Path

import pytest

from cabledger.session import build_session
from cabledger.sources.warehouse import Warehouse
from tests.support.folders import write_edge_case_folder, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks once to mimic a cluster.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*, 2]",
        {
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to 30,000 synthetic trips with realistic patterns and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def all_folders(sample_folder, awkward_folder, empty_folder):
    return [sample_folder, awkward_folder, empty_folder]


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def session_settings(spark):
    """Provide a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def fully_spread(session_settings):
    """Disable auto-broadcast joins and partition coalescing to get the plans of large tables."""
    session_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )
