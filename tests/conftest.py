"""Shared fixtures: one local Spark session and the test-data folders."""

import os
import tempfile

import pytest

from tipoff.session import build_session


def data_dir(name: str) -> str:
    """Folder ``name`` (``sf0.001``, ``odd``...) under the test-data root from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tipoff-tests-")
    session = build_session("local[*]", 8, extra={"spark.checkpoint.dir": f"{work}/checkpoints",
                                                  "spark.sql.warehouse.dir": f"{work}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
