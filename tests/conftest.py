import os
import tempfile

import pytest
from pyspark.sql import SparkSession

LAKE_TABLES = [
    "site_registry",
    "observations",
    "weather_lines",
    "landed_files",
    "archived_files",
    "topic_messages",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("sunwind-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests run without a cluster setting; use a fresh folder of their own.
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="sunwind-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def lake_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def lake() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def lake_odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch(spark) -> str:
    from sunwind.session import run_folder

    return run_folder(spark, "test")
