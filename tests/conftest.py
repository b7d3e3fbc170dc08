import os
from pathlib import Path

import pytest

from casetally.plans.defaults import PLAN_DAY_ENV_VAR
from casetally.session import session_builder

TIME_ZONE = "America/Sao_Paulo"
# The tests run thousands of tiny jobs, so JVM startup time matters more than peak throughput.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session", autouse=True)
def plan_day():
    """Pin the plan day to the reporting date of the sample tables."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(PLAN_DAY_ENV_VAR, "2021-01-29")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with midnight DST gaps, which must not affect results."""
    session = (
        session_builder("casetally-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.session.timeZone", TIME_ZONE)
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Duser.timezone={TIME_ZONE} {FAST_STARTUP_JVM_OPTIONS}",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.shuffle.sort.bypassMergeThreshold", "1")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
