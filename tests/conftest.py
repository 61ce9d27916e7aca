import os

import duckdb
import pytest

from changeflow.operators.skew import MIN_HOT_ROWS_SETTING
from changeflow.queries.tables import SCHEMAS
from changeflow.runtime import session_builder
from changeflow.sources.table import Table

# Disable the optimizing JIT compiler, which does not help short runs, and Derby's log file.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-Dderby.stream.error.method=java.io.OutputStream.nullOutputStream"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone to catch time-zone-dependent results."""
    session = (
        session_builder("changeflow-tests")
        .master("local[*]")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Create a session with a low hot-key threshold so small inputs exercise skew handling."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_SETTING, "4")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(params=["spark", "slicing_spark"], ids=["plain", "sliced"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    """The site's tables, ordinary and with extra nulls and repeats."""
    dataset_dir = os.path.join(data_root, request.param)
    if request.param == "odd" and not os.path.isdir(dataset_dir):
        pytest.skip("there is no copy of the tables with extra nulls and repeats")
    return dataset_dir


@pytest.fixture(scope="module")
def duck(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))
