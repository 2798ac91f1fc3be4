import os

import pytest
from pyspark.sql import SparkSession

from hireledger.session import configured
from hireledger.storage.warehouse import Warehouse
from tests.awkward import LARGE_DATA_CONF, generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "3g",
        # The tests run thousands of tiny jobs, so use fast JIT compilation and a large code cache.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
        ),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a zone far from UTC that observes DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to about 20,000 realistic rentals and their users, vehicles, locations, deliveries and uploads."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "output"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample dataset with the default config, and the edge-case dataset with `LARGE_DATA_CONF`."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")
