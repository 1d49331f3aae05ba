"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskloom.operators.lookups import BROADCAST_LIMIT_SETTING
from riskloom.operators.privacy import SECRET_VARIABLE
from riskloom.session import build_session, unless_configured
from tests.awkward import write_edge_case_copy
from tests.rows import SAMPLE_SECRET


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with DST and a half-hour UTC offset to expose time zone dependencies.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("riskloom-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    os.environ[SECRET_VARIABLE] = SAMPLE_SECRET
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(sample_tables: str) -> str:
    return f"{sample_tables}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(sample_tables: str) -> str:
    return f"{sample_tables}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the small sample tables plus edge-case rows."""
    return write_edge_case_copy(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and broadcasts so that small data gets large-scale plans."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_LIMIT_SETTING: "-1",
    }
    with unless_configured(spark, conf):
        yield
