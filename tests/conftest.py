import os
from functools import partial

import pytest

from treelens.session import build_session, changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_dir_for_scale(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def large_sample_tables() -> str:
    return _data_dir_for_scale("sf0.1")


@pytest.fixture
def with_settings(spark):
    """Provide a context manager that temporarily overrides Spark session settings."""
    return partial(changed_settings, spark)
