import itertools
import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from lapledger.session import build_session
from lapledger.sources.tables import RawTables
from tests.builders import write_tables
from tests.rough_data import write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the sample tables with many corrupted values."""
    return write_corrupted_copy(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def make_raw(spark, tmp_path) -> Callable[..., RawTables]:
    """Return a factory that builds raw tables from lists of rows. Omitted tables are empty."""
    folders = (tmp_path / f"raw-{i}" for i in itertools.count())
    return lambda **tables: RawTables(spark, write_tables(next(folders), **tables))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out put")
