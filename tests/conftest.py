import os
import shutil
import tempfile
import time

import pytest

# Collected timestamps become naive datetimes in the process's local zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

from eventide.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="eventide-test-")
    session = build_session("local[4]", "eventide-tests", 4, {"spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()
    shutil.rmtree(ckpt, ignore_errors=True)


@pytest.fixture
def make_folder(spark, tmp_path):
    """Writes small tables built by a test as ``<name>.parquet`` in a fresh folder."""
    from eventide.sources.tables import schema_of

    made = []

    def make(**tables):
        made.append(1)
        root = tmp_path / f"data{len(made)}"
        for name, rows in tables.items():
            spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
        return str(root)
    return make
