"""Shared fixtures, including the local Spark session and the sample data directory."""

import os
from pathlib import Path

import pytest

from inktrail.operators.skew import GROUP_ROWS_SETTING
from inktrail.session import build_session
from inktrail.sources.store import Store

# Tests run many short jobs, for which the optimizing JIT compiler costs more than it saves.
JVM_FLAGS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone with DST gaps, which must not affect any result."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    java_options = f"{JVM_FLAGS} -Dderby.stream.error.file={scratch_dir}/derby.log"
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def small_groups(spark):
    """Lower the skew threshold so that small groups trigger slicing and salting."""
    spark.conf.set(GROUP_ROWS_SETTING, "12")
    yield
    spark.conf.unset(GROUP_ROWS_SETTING)
