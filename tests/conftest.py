import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ordertide import queries
from ordertide.operators.skew import HOT_KEY_ROWS_CONF
from ordertide.sources.tables import BUCKET_BYTES_CONF
from tests.rough import make_fuzzed_dataset


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving to check that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> Path:
    return data_root / "sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def rough_data(small_data, tmp_path_factory) -> Path:
    return make_fuzzed_dataset(small_data, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def as_if_huge(spark):
    """Force large-scale query plans: disable auto-broadcast and coalescing, and lower hot-key and bucket thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS_CONF: "4",
        BUCKET_BYTES_CONF: "8000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "huge"])
def either_scale(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
