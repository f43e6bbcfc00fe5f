"""Shared fixtures: the Spark session and the archives that queries are tested against."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from blotter.settings import BROADCAST_BYTES, HOT_KEY_ROWS, overridden
from blotter.tables.warehouse import Warehouse
from tests.archives import write_archive, write_edge_case_archive

# Settings that force small inputs through the code paths for large and skewed data.
JOIN_STRATEGIES = {
    "broadcast": {},
    "shuffle": {BROADCAST_BYTES: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    "hot_keys": {BROADCAST_BYTES: "-1", HOT_KEY_ROWS: "2"},
}

# Run the edge-case archive as if it were large and skewed, in a time zone far from UTC.
ARCHIVE_SETTINGS = {
    "awkward": JOIN_STRATEGIES["hot_keys"]
    | {"spark.sql.session.timeZone": "America/Los_Angeles"},
}

# The tests run thousands of tiny jobs, so compilation and bookkeeping would otherwise dominate.
_FAST_STARTUP_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that allows two attempts per task, so tests can exercise task retries."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=_FAST_STARTUP_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture(params=JOIN_STRATEGIES)
def join_route(request, spark):
    with overridden(spark, JOIN_STRATEGIES[request.param]):
        yield request.param


@pytest.fixture(scope="session")
def sample_archive():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def conflicting_archive(tmp_path_factory):
    return write_edge_case_archive(
        tmp_path_factory.mktemp("conflicting"), conflicting_update=True
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def archive(request, spark):
    with overridden(spark, ARCHIVE_SETTINGS.get(request.param, {})):
        yield request.getfixturevalue(f"{request.param}_archive")
