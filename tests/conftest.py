import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_rows
from tests.support import sample_folder, start_test_session, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_test_session()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table query plans and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
