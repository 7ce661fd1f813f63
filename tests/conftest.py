import os
import tempfile

import pytest

from fixtura.session import local_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, shuffle_partitions=8, app="fixtura-tests")
    # Jobs that write use the cluster's shared checkpoint folder; set one
    # only where the environment leaves it unset.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="fixtura-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def work_dir(spark, tmp_path):
    """A fresh shared folder for jobs that write (warehouses, stream checkpoints)."""
    return str(tmp_path / "work")
