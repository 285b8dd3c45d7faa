import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tallyhouse.session import build_session, temporary_settings
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import FACTS

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("JAVA_TOOL_OPTIONS", jvm_options)
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Limit UI history because the suite runs thousands of jobs with the default heap size.
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedJobs": "20",
        "spark.ui.retainedStages": "20",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_facts(spark, data_dir):
    return read_table(spark, str(data_dir / "sf0.01"), FACTS)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))
