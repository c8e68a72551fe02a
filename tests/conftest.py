import os
import tempfile

import pytest

from lakefeeds.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="lakefeeds-tests", shuffle_partitions=4)
    # Use the session's shared folder; only where none is set, a fresh local one.
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakefeeds-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    from lakefeeds.session import new_run_dir
    return new_run_dir(spark, "test")
