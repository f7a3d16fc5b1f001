"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from skyledger.operators.skew import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS
from skyledger.session import build_session, overridden
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")

# On tiny inputs the JVM's optimizing JIT compiler costs more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir} {_FAST_STARTUP_JVM_OPTIONS}",
        "spark.sql.shuffle.partitions": "4",
        # Results are defined in UTC. A zone with a half-hour offset and DST exposes time zone bugs.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def at_scale(spark):
    """Force large-scale code paths on small inputs: skewed key splitting, shuffle joins and many Arrow batches."""
    settings = {
        MIN_SLICE_ROWS: "1",
        MAX_BROADCAST_ROWS: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with overridden(spark, settings):
        yield
