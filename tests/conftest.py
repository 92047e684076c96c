import os
import random

import pytest
from pyspark.sql import SparkSession

from lintel.sources.tables import SCHEMAS
from tests import odd_rows
from tests.support import add_file, load


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of sample tables in TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with an unusual UTC offset to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def data_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write each sample table plus its edge-case rows, shuffled across three files, and return the directory."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for table in SCHEMAS:
        rows = load(sample_dir, table) + getattr(odd_rows, table)()
        random.Random(1).shuffle(rows)
        for file_index in range(3):
            add_file(tables_dir, table, rows[file_index::3])
    return str(tables_dir)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Set session options for one test."""
    original_values = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_values.items():
        spark.conf.set(name, value)
