import os

import pytest

from hitloom.operators import joins
from hitloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        # Results must not depend on the time zone, so run all tests with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Coalescing would put small inputs in one partition and hide partition-boundary bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("hitloom tests", "local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset of about 10,000 requests and 1,000 documents."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def too_large_to_broadcast(monkeypatch):
    """Inflate join size estimates to force the non-broadcast path used for large datasets."""
    monkeypatch.setattr(
        joins, "measure", lambda df: joins.SizeEstimate(rows=2**40, bytes=2**50)
    )
