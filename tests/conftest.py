from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.helpers import TIGHT_LIMITS, sample_dir, settings
from tests.naive.tables import Tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    """Small synthetic input tables covering edge cases and data quality issues."""
    data_dir = tmp_path_factory.mktemp("odd_tables")
    made_up.write_tables(data_dir, **made_up.make_edge_case_rows())
    return Tables(str(data_dir))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    data_dir = tmp_path_factory.mktemp("empty_tables")
    made_up.write_tables(data_dir)
    return Tables(str(data_dir))


@pytest.fixture(scope="session")
def sample_tables() -> Tables:
    """The medium-sized sample dataset."""
    return Tables(sample_dir())


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the limits so that the test data has both normal and oversized recordings, folders and groups."""
    with settings(spark, TIGHT_LIMITS):
        yield
