import os

import pytest
from hypothesis import HealthCheck, settings

from docledger.session import build_session
from tests.support import open_duckdb

# Test tables are tiny, so the JVM's optimizing JIT compiler would cost more time than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": 8,
            # Use a time zone with daylight saving time to expose unintended timestamp shifts.
            "spark.sql.session.timeZone": "Europe/Rome",
            "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse"),
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.ui.enabled": False,
            "spark.ui.showConsoleProgress": False,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    with open_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"
