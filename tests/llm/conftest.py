"""A local Spark session with shared scratch folders for the corpus jobs."""

import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("corpus-tests")
        .config("spark.sql.shuffle.partitions", "5")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="corpus-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
