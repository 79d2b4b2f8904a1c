import os
import tempfile

import pytest

from cropspark.session import STORE_CONF, build_session


def data_dir(scale):
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    store = tempfile.mkdtemp(prefix="cropspark-test-store-")
    ckpt = tempfile.mkdtemp(prefix="cropspark-test-ckpt-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        extra={STORE_CONF: store, "spark.checkpoint.dir": ckpt},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return data_dir("odd")
