import os
import time

import pytest

from sitetally.operators import skew
from sitetally.scratch import CHECKPOINT_SETTING
from sitetally.session import build_session
from tests.comparing import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts collected timestamps to the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Every sort and aggregation zeroes a full memory page first, and the default size targets large inputs.
            "spark.buffer.pageSize": "1m",
            # Tests run thousands of tiny jobs that finish before the optimizing JIT compiler pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(params=["none hot", "some hot", "all hot"])
def any_hot_keys(request, monkeypatch):
    """Run a test with no keys, only the high-frequency keys, and all keys treated as hot (skewed)."""
    if request.param == "some hot":
        monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    else:
        stub_hot_keys = [0] * skew.MAX_HOT_KEYS if request.param == "all hot" else []
        monkeypatch.setattr(skew, "hot_keys", lambda *_: stub_hot_keys)
