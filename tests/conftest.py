import os
from pathlib import Path

import pytest

from clerkwork.session import build_session
from tests.odd_tables import write_fuzzed_tables
from tests.support import LARGE_DATA_SETTINGS, TableBuilder, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(spark, sample_data, tmp_path_factory) -> str:
    return write_fuzzed_tables(sample_data / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture
def tables(spark, tmp_path) -> TableBuilder:
    return TableBuilder(tmp_path / "data")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield
