import os
import tempfile

import pytest

from roastline.session import build_session


def data_dir(scale: str) -> str:
    """The folder of one sample size, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", app_name="roastline-tests", shuffle_partitions=8,
                            extra_conf={"spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(warehouse, "_checkpoints"))
    yield session
    session.stop()
