import os

import pytest
from pyspark.sql import SparkSession

from clickmill.session import RECOMMENDED_CONF, settings

# Results must not depend on the session time zone, so the tests use one with daylight saving.
TEST_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = (
        SparkSession.builder.appName("clickmill tests")
        .master("local[*]")
        .config(map={**RECOMMENDED_CONF, **TEST_CONF, **dir_conf})
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def many_slices(spark):
    """Force multiple shuffle partitions and disable auto-broadcast joins to mimic large tables."""
    conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield
