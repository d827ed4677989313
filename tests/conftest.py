import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return d


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tablescope-test-ckpt-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("tablescope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture
def tmpdir_run():
    return tempfile.mkdtemp(prefix="run-")
