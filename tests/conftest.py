import os
from pathlib import Path

import pytest

from starhouse.session import create_session
from starhouse.sources.warehouse import Warehouse
from tests import awkward, small_chain
from tests.feeds import write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny queries, so compilation time dominates execution time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_feeds(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_feeds(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_feeds(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def blank_feeds(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("blank"))


@pytest.fixture(scope="session")
def small_chain_csv(tmp_path_factory):
    return small_chain.write_csv(tmp_path_factory.mktemp("small_chain"))
