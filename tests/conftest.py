import os
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tests.odd_extract import write_edge_case_extract
from wardhouse.schema import FEEDS
from wardhouse.sources.csv_files import write_csv_feed
from wardhouse.sources.extract import open_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_extract(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_csv_dir(spark, odd_dir, tmp_path_factory):
    csv_dir = str(tmp_path_factory.mktemp("odd_csv"))
    extract = open_extract(spark, odd_dir)
    for feed in FEEDS:
        write_csv_feed(extract[feed], csv_dir, feed)
    return csv_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_extract(data_dir, size=0)
    return str(data_dir)


@pytest.fixture
def database():
    """Return a unique catalog database name for each test."""
    return f"test_{uuid4().hex}"
