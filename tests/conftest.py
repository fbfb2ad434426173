import os

import pytest
from pyspark.sql import SparkSession

from postlens.models.sentiment import SentimentModel
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Use four cores and retry failed tasks once to mimic a cluster.
        SparkSession.builder.master("local[4,2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Results must not depend on the session time zone. This one has a DST gap in March 2016.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the medium test dataset (scale factor 0.01)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to the largest test dataset (scale factor 0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write the hand-written edge-case tables to a temporary directory and return its path."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_tables(tables_dir, awkward.TABLES)
    return str(tables_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def model(spark, awkward_dir):
    """Return a small model that classifies "good" as positive and "bad" as negative."""
    return SentimentModel.from_tables(spark, awkward_dir)
