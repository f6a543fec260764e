"""Fixtures shared by all tests. Set ``TEST_DATA_DIR`` to the folder containing the sample data."""

import os
import uuid
from contextlib import ExitStack

import pytest

from tarnworks.session import get_session, create_small_dataframe
from tarnworks.tables.registry import create_schema
from tarnworks.tables.versioned import VersionedTable
from tests.awkward_data import generate_edge_case_rows, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Retry a failed task once, since a cluster would also retry it.
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one that has daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("tarnworks-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize a test over the sample data and the edge-case data."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def schema(spark, tmp_path):
    """Create a SQL schema in the test's temporary folder and return its name."""
    name = f"test_{uuid.uuid4().hex[:12]}"
    create_schema(spark, name, str(tmp_path))
    return name


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value until the test ends."""
    with ExitStack() as stack:

        def set_conf(key, value):
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins to simulate large inputs on a cluster."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
