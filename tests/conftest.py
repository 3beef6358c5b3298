"""Shared fixtures for Spark sessions and test data directories."""

import sys

import pytest

from creditroll.runtime import sizing
from creditroll.runtime.session import get_or_create_session
from tests import samples
from tests.support import write_data_dir, create_test_session

# These settings force the query plans for large, skewed inputs on just a few hundred rows.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    sizing.HOT_KEY_ROWS.setting: 10,
    sizing.HOT_PAIRING_ROWS.setting: 8,
    sizing.LARGE_SET_ROWS.setting: 25,
    sizing.LARGE_BUCKET_ROWS.setting: 4,
    sizing.FREQUENT_PERSON_ROWS.setting: 6,
}
# Without its native library, Hadoop starts a `chmod` process for every local file that it writes.
VFORK_JVM_OPTION = (
    "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_or_create_session(
        {
            # Allow one retry so that failed tasks are rerun, as they are on a cluster.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {VFORK_JVM_OPTION}",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark):
    """Return a session that disables auto-broadcast and treats keys with a dozen rows as hot."""
    return create_test_session(spark, LARGE_SCALE_SETTINGS)


@pytest.fixture(params=["spark", "large_scale"])
def any_scale(request):
    """Run a test with both the small-input and the large-input query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a small data directory with edge-case values, ties, orphan rows and hot keys."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))
