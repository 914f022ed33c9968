import os
from pathlib import Path

import pytest

from lakemirror.session import session_builder
from tests.support.odd_lake import write_edge_case_lake

# Disable automatic broadcast joins and partition coalescing so that small inputs are planned like large ones.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("lakemirror-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving time; results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONFIG)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_lake(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_lake(tmp_path_factory):
    return write_edge_case_lake(tmp_path_factory.mktemp("odd-lake"), seed=1)


@pytest.fixture(params=["sample_lake", "odd_lake"])
def lake(request, configure):
    """Return a directory of exported tables: realistic sample data, then edge cases run with ``LARGE_DATA_CONFIG``."""
    if request.param == "odd_lake":
        configure(LARGE_DATA_CONFIG)
    return request.getfixturevalue(request.param)
